import pytest

from martwatch import cli
from martwatch.functions.times import TimeWindow
from martwatch.sources.text_files import read_csv
from tests.building import NOW
from tests.comparing import collect_rows


def test_parses_options_using_job_parameter_types():
    parse = cli.build_parser().parse_args
    options = parse(
        [
            "execution_monitor_report",
            "in",
            "--window",
            "/2025-03-15",
            "--environments",
            "a",
            "b",
        ]
    )
    assert (options.window, options.environments) == (TimeWindow(None, NOW), ["a", "b"])
    assert (
        parse(["model_graph_export", "in", "--no-include-sources"]).include_sources
        is False
    )
    assert (
        parse(
            ["run_log_errors", "in", "--start", "2025-03-15T00:00", "--hours", "1.5"]
        ).start
        == NOW
    )


def test_writes_result_to_output_path(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "model_hubs",
            f"{data_root}/sf0.001",
            "--limit",
            "1",
            "--output",
            f"{tmp_path}/out",
            "--output-format",
            "csv",
        ]
    )
    assert set(collect_rows(read_csv(spark, f"{tmp_path}/out"), "position")) == {("1",)}
