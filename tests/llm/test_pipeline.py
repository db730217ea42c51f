"""The insults and personal data in these documents are synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from martwatch.llm.inputs import CORPUS_SCHEMAS
from martwatch.llm.tokenization import Vocabulary, decode
from tests.building import make_arrow_table, make_df
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import prose, with_conflicting_columns


def tables(directory, docs):
    for name, rows in {"documents": docs, "labels": []}.items():
        pq.write_table(
            make_arrow_table(CORPUS_SCHEMAS[name], rows), directory / f"{name}.parquet"
        )
    return str(directory)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    texts = [prose(rng, 20) for _ in range(200)]
    texts[3] += " Mail jo@example.org now."
    texts += [
        "You stupid idoit, you moron.",
        texts[0],
        texts[1] + " One more.",
        None,
        "",
    ]
    docs = [
        (n, text, "en", "large" if n % 5 == 4 or n > 50 else f"small{n % 5}", 0)
        for n, text in enumerate(texts)
    ]
    tokens_df = corpus_pipeline.run(spark, tables(tmp_path, docs), f"{tmp_path}/stages")
    outputs = {
        name: spark.read.parquet(f"{tmp_path}/stages/{name}").toArrow()
        for name, _ in corpus_pipeline.STAGES[:-1]
    }
    assert {tuple(table.column_names) for table in outputs.values()} == {
        ("doc_id", "text", "lang", "source", "n_chars")
    }

    assert sorted(outputs["toxicity"]["doc_id"].to_pylist()) == [
        *range(200),
        201,
        202,
        203,
        204,
    ]
    assert sorted(outputs["near_duplicates"]["doc_id"].to_pylist()) == [
        *range(200),
        203,
        204,
    ]
    texts[3] = texts[3].replace("jo@example.org", "[EMAIL]")
    expected_redacted = [
        (n, texts[n], None if n == 203 else len(texts[n]))
        for n in [*range(200), 203, 204]
    ]
    assert_rows_equal(
        collect_rows(outputs["personal_data"], "doc_id", "text", "n_chars"),
        expected_redacted,
    )
    source_counts = Counter(outputs["source_mix"]["source"].to_pylist())
    # The large source is four times the mean size, so it is weighted as twice the mean. Each block holds three documents.
    assert source_counts == pytest.approx(
        {"large": 80, **{f"small{index}": 10 for index in range(4)}}, abs=3
    )
    decoded_df = decode(tokens_df.filter("round_trip_ok"), Vocabulary.from_ranks())
    assert_rows_equal(
        collect_rows(decoded_df, "doc_id", "decoded_text"),
        collect_rows(outputs["source_mix"], "doc_id", "text"),
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, tables(tmp_path, [])).count() == 0


@pytest.mark.parametrize(
    ("stage", "rows_left"), list(zip(corpus_pipeline.STAGES, [5, 4, 5, 3, 5]))
)
def test_stage_handles_nulls_duplicates_and_conflicting_columns(
    spark, tmp_path, stage, rows_left
):
    rows = [
        (None,) * 5,
        (1, "twice", None, "a"),
        (1, "twice", None, "a"),
        (2, "", "en", "a", 0),
        (3, "no source"),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, CORPUS_SCHEMAS["documents"], rows)
    )
    result_df = stage[1](spark, docs_df, tables(tmp_path, []))
    assert (
        collect_rows(result_df, "kept", "score", "row", "a.b")
        == [("kept", "score", "row", "a.b")] * rows_left
    )
