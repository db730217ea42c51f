import json
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from martwatch.jobs import JOBS
from martwatch.plans.lineage.documents import MANIFEST, get_latest_documents
from martwatch.plans.runs.records import RunLog
from martwatch.sources import table as tables
from martwatch.sources.commits import CommitLog, ConcurrentWriteError
from martwatch.sources.inputs import get_input_path, read_input
from martwatch.sources.raw_files import as_log_lines, read_project_folders
from martwatch.sources.table import KeyedTable, SchemaMismatchError, Table
from martwatch.sources.text_files import (
    read_csv,
    write_csv_and_count,
    write_csv,
    write_json_lines,
)
from martwatch.sources.workspace import generate_temp_path, get_checkpoint_folder
from martwatch.streaming.logs import EventIngest
from tests.building import ago, make_event, make_df
from tests.comparing import assert_rows_equal, collect_rows

SPECIAL_CHAR_TEXTS = [
    'a "b", c',
    "back\\slash\\",
    '\\"',
    " padded\t",
    "one\ntwo",
    "one\r\ntwo\r",
    "#hash",
    "Größe 𝄞",
    '""',
    "null",
]


def test_table_replace_is_atomic_for_readers(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    snapshot_df = table.replace(spark.range(3), step=1)
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(0, 8, 1, 4).selectExpr(
                "if(id < 7, id, raise_error('stopped')) AS id"
            ),
            step=2,
        )
    reopened = Table(spark, str(tmp_path))
    assert (reopened.read().count(), reopened.progress("step")) == (3, 1)
    reopened.replace(reopened.read().filter("id > 0"))
    assert (snapshot_df.count(), table.read().count(), table.progress("step")) == (
        3,
        2,
        None,
    )


def test_create_is_noop_when_table_exists(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create(spark.range(0).schema)
    assert (table.read().dtypes, table.read().count()) == ([("id", "bigint")], 0)
    table.append(spark.range(2))
    table.create(spark.range(0).toDF("other").schema)
    assert_rows_equal(collect_rows(table.read(), "id"), [(0,), (1,)])


@pytest.mark.parametrize(
    "columns", [["int(id) AS id"], ["id AS other"], ["id", "1 AS extra"]]
)
def test_append_rejects_schema_mismatch(spark, tmp_path, columns):
    table = Table(spark, str(tmp_path))
    table.create(spark.range(0).schema)
    with pytest.raises(SchemaMismatchError):
        table.append(spark.range(1).selectExpr(*columns))


def test_upserts_merge_by_key_and_compaction_preserves_results(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "SEGMENTS_PER_COMPACTION", 2)
    table = KeyedTable(
        spark,
        str(tmp_path),
        lambda df: df.groupBy("k").agg(F.sum("n").alias("n")),
        ["k"],
    )
    for i in range(9):
        table.upsert(
            make_df(spark, "k string, n bigint", [("all", 1), (f"only-{i % 2}", i)]),
            last=i,
        )
    assert_rows_equal(
        collect_rows(table.read()), [("all", 9), ("only-0", 20), ("only-1", 16)]
    )
    assert collect_rows(
        table.lookup(make_df(spark, "k string", [("all",), ("all",), ("none",)]))
    ) == [("all", 9)]
    active_segments = {path.split("/")[-3] for path in table.read().inputFiles()}
    assert len(active_segments) == 2
    assert (
        set(table.unused_segments())
        == {path.name for path in tmp_path.glob("segment=*")} - active_segments
    )


def test_commit_log_finds_latest_commit_and_rejects_overwrite(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    for number in range(1, 20):
        assert (
            commit_log.last_number()
            == commit_log.last_number(number // 2 - 1 if number > 1 else 0)
            == number - 1
        )
        commit_log.write(number, {"number": number})
    with pytest.raises(ConcurrentWriteError):
        commit_log.write(7, {})
    assert commit_log.read(7) == {"number": 7}


def test_csv_round_trip_is_lossless(spark, tmp_path):
    rows = [
        (i, text, ago(microseconds=i))
        for i, text in enumerate([*SPECIAL_CHAR_TEXTS, None, "x" * 2_000_000])
    ]
    df = make_df(spark, "n int, text string, at timestamp", rows)
    assert write_csv_and_count(df, str(tmp_path / "out")) == len(rows)
    assert_rows_equal(
        collect_rows(read_csv(spark, str(tmp_path / "out"), df.schema)), rows
    )


def test_json_lines_include_null_fields(spark, tmp_path):
    write_json_lines(
        make_df(spark, "a string, b int", [("é", None)]), str(tmp_path / "out")
    )
    assert (
        "".join(path.read_text() for path in (tmp_path / "out").glob("*.json"))
        == '{"a":"é","b":null}\n'
    )


def test_export_fails_if_directory_exists(spark, tmp_path):
    with pytest.raises(Exception, match="already exists"):
        write_csv(spark.range(1), str(tmp_path))


@pytest.mark.parametrize(
    ("file_format", "write"), [("json", write_json_lines), ("csv", write_csv)]
)
def test_read_input_supports_json_and_csv(
    spark, data_root, tmp_path, file_format, write
):
    samples_df = read_input(spark, f"{data_root}/sf0.001", "metric_samples")
    write(samples_df, get_input_path(str(tmp_path), "metric_samples", file_format))
    assert_rows_equal(
        collect_rows(read_input(spark, str(tmp_path), "metric_samples", file_format)),
        collect_rows(samples_df),
    )


def test_raw_log_files_support_batch_and_streaming_reads(spark, tmp_path):
    finish = make_event("Q012", "model.p.a", ts=ago(seconds=1))
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    (log_dir / "build.log").write_text(
        "\n".join(
            [
                finish,
                "plain text",
                make_event("Q011", "model.p.a", ts=ago(seconds=4)),
                finish,
            ]
        )
    )
    assert collect_rows(
        RunLog.from_lines(as_log_lines(spark.read.text(str(log_dir)))).finishes(),
        "duration",
    ) == [(3.0,)]
    streamed_df = EventIngest(spark, str(tmp_path / "job")).catch_up(
        as_log_lines(spark.readStream.text(str(log_dir)))
    )
    assert_rows_equal(collect_rows(streamed_df, "code"), [("Q011",), ("Q012",)])


def test_jobs_detect_input_format(spark, tmp_path):
    (tmp_path / "run_log_lines.log").write_text(
        "\n".join([make_event("Q012", "model.p.a"), "plain text", make_event("Z038")])
    )
    (tmp_path / "batch_job_runs.json").write_text(
        '{"job_run_id": "r", "job_name": "j", "started_on": "2025-03-01"}'
    )
    assert collect_rows(JOBS["invocation_counters"](spark, str(tmp_path))) == [
        ("run-1", 1, 0, 0, True)
    ]
    assert collect_rows(
        JOBS["completed_invocations_stream"](spark, str(tmp_path)), "invocation_id"
    ) == [("run-1",)]
    assert collect_rows(
        JOBS["job_run_history"](spark, str(tmp_path)), "job_run_id"
    ) == [("r",)]


def test_each_document_directory_is_read_as_a_project(spark, tmp_path):
    for name in ("shop", "bank"):
        (tmp_path / name / "target").mkdir(parents=True)
        (tmp_path / name / "target" / MANIFEST).write_text(
            json.dumps({"metadata": {"project_name": name}}, indent=2)
        )
        (tmp_path / name / "notes.txt").write_text("not a project file")
    files_df = read_project_folders(spark, str(tmp_path))
    assert files_df.count() == 2
    assert_rows_equal(
        collect_rows(
            get_latest_documents(files_df, MANIFEST).select(
                "document.metadata.project_name"
            )
        ),
        [("shop",), ("bank",)],
    )


def test_temp_paths_are_unique_and_under_checkpoint_dir(spark):
    assert generate_temp_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert generate_temp_path(spark, "job") != generate_temp_path(spark, "job")


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode():
    def make_fake_session(master, checkpoint_dirs):
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(sparkContext=context, conf={})

    checkpoint_dirs = []
    assert [
        get_checkpoint_folder(make_fake_session("local[2]", checkpoint_dirs))
    ] == checkpoint_dirs
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_fake_session("yarn", []))
