import csv
import json

import pytest

from martwatch.plans.flows import levels, sheets, stages
from martwatch.plans.flows.stages import DEPENDENCY, ENTITY, LOOKUP, MODEL_VIEW, TRIGGER
from martwatch.sources.text_files import read_csv
from tests.building import NOW, make_df, project_files
from tests.comparing import assert_rows_equal, collect_rows

SHEET_COLUMNS = (
    "entity",
    "model_view",
    "base_bde_trigger",
    "base_bde_dependancy",
    "parallel_lookup",
)


def make_relationship_sheet(spark, *rows):
    numbered_rows = [
        {"sheet_id": 1, "row_no": 3 * n, **dict(zip(SHEET_COLUMNS, cells))}
        for n, cells in enumerate(rows)
    ]
    return make_df(
        spark,
        "relationship_rows",
        [*numbered_rows[::-1], {"sheet_id": 2, "row_no": 99}],
    )


def inspect_csv_headers(spark, *contents, without=()):
    return levels.inspect_headers(
        project_files(spark, *((1, "levels.csv", text) for text in contents)), without
    )


def test_flatten_forward_fills_splits_and_cleans_cells(spark, any_group_size):
    sheet_df = make_relationship_sheet(
        spark,
        (),
        (None, "before any entity", "N/a", " n/A ", ",\u00a0,"),
        (" Order\t", "v", "n/a", "a, a", "x,N/A, N/a"),
        (),
        ("", "blank is not merged"),
        (None, "nor is this filled"),
    )
    assert_rows_equal(
        collect_rows(sheets.flatten(sheet_df), *SHEET_COLUMNS),
        [
            (None, "before any entity", "N/a", None, None),
            *[("Order", "v", None, "a", lookup) for lookup in ("x", None, "N/a")] * 2,
            ("Order", None, None, None, None),
            (None, "blank is not merged", None, None, None),
            (None, "nor is this filled", None, None, None),
        ],
    )


def test_csv_sheets_preserve_row_order_and_export_as_json_lines(
    spark, tmp_path, caplog
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        'Entity,Model  View (v2.0),Lookups\nA,"two\nlines","x,y"\n,second,\nB,third,z\n'
    )
    (tmp_path / "in" / "b.csv").write_text(
        "Entity,Model  View (v2.0),Lookups\n,other sheet,\n"
    )
    sheets_df = sheets.read_sheets(spark, f"{tmp_path}/in")
    flattened_df = sheets.flatten(
        sheets_df, fill=["ENTITY", "Colour"], split=["lookups"], stamp=NOW
    )
    assert "the sheet has no column 'Colour'" in caplog.text
    assert_rows_equal(
        collect_rows(
            sheets.export_flattened_rows(flattened_df, f"{tmp_path}/out", "json"),
            "row_no",
            "entity",
            "model_view_v20",
            "lookups",
        ),
        [
            (1, "A", "two\nlines", "x"),
            (1, "A", "two\nlines", "y"),
            (2, "A", "second", None),
            (3, "B", "third", "z"),
            (1, None, "other sheet", None),
        ],
    )
    for path in (tmp_path / "out").glob("*.json"):
        for record in map(json.loads, path.read_text().splitlines()):
            assert list(record) == [
                "@timestamp",
                "sheet_id",
                "row_no",
                "entity",
                "model_view_v20",
                "lookups",
            ]
            assert record["@timestamp"] == "2025-03-15T00:00:00+00:00"
    with pytest.raises(ValueError, match="format"):
        sheets.export_flattened_rows(flattened_df, f"{tmp_path}/other", "xlsx")


def test_lookups_link_to_dependencies_or_fall_back_to_trigger(spark, tmp_path):
    sheet_df = make_relationship_sheet(
        spark,
        ("E", "v1", "t", "d, d, n/a", "x"),
        (None, "v2", "t", "N/A", "x"),
        (None, " ", None, "d", None),
        (None, "", None, None, "unreachable"),
        (None, None, "skipped", "d", "x"),
    )
    edges_df = stages.export_edges(
        stages.build_weighted_edges(sheet_df), f"{tmp_path}/out"
    )
    expected = [
        (DEPENDENCY, "d", LOOKUP, "x", 2),
        (TRIGGER, "", DEPENDENCY, "d", 1),
        (TRIGGER, "t", DEPENDENCY, "d", 2),
        (TRIGGER, "t", LOOKUP, "x", 1),
        (ENTITY, "E", MODEL_VIEW, "v1", 1),
        (ENTITY, "E", MODEL_VIEW, "v2", 1),
        (MODEL_VIEW, "v1", TRIGGER, "t", 1),
        (MODEL_VIEW, "v2", TRIGGER, "t", 1),
    ]
    assert_rows_equal(collect_rows(edges_df.drop("sheet_id")), expected)
    files = sorted((tmp_path / "out").glob("*.csv"))
    exported_rows = [
        tuple(row[1:5])
        for path in files
        for row in csv.reader(path.read_text().splitlines()[1:])
    ]
    assert exported_rows == [edge[:4] for edge in expected]
    assert collect_rows(stages.count_by_stage(edges_df)) == [(1, 1, 2, 2, 1, 1, 8, 10)]


def test_flow_traverses_shared_nodes_but_not_same_name_in_other_stages(spark):
    edges_df = stages.build_weighted_edges(
        make_relationship_sheet(
            spark, ("A", "v", "t", "d"), ("B", "w", "t", "e", "x"), ("C", "t", "d", "f")
        )
    )
    reachable_edges = [("A", "v"), ("v", "t"), ("t", "d"), ("t", "e"), ("e", "x")]
    assert_rows_equal(
        collect_rows(stages.get_first_entity_flows(edges_df), "src", "dst"),
        reachable_edges,
    )
    assert_rows_equal(
        collect_rows(stages.get_entity_flows(edges_df, ["C", "?"]), "src", "dst"),
        [("C", "t"), ("t", "d"), ("d", "f")],
    )
    assert stages.get_entity_flows(edges_df, []).count() == 10


LEVEL_PATHS_CSV = "count,level10_table,note,level2_table,level1_table\r\n5,C,-,B,A\r\n\r\n-2,C,,,A\r\n+3,A,,B ,A\r\n7,D,,B"


def test_levels_sort_numerically_and_do_not_link_across_gaps(spark):
    steps_df = levels.explode_path_steps(inspect_csv_headers(spark, LEVEL_PATHS_CSV))
    assert_rows_equal(
        collect_rows(levels.links(steps_df)),
        [
            (1, "A", 2, "B", 5),
            (2, "B", 10, "C", 5),
            (1, "A", 2, "B ", 0),
            (2, "B ", 10, "A", 0),
            (2, "B", 10, "D", 7),
        ],
    )
    without_level2_df = levels.explode_path_steps(
        inspect_csv_headers(
            spark,
            LEVEL_PATHS_CSV,
            "level1_table,level2_table,count\nA,B,1",
            without=[2],
        )
    )
    assert_rows_equal(
        collect_rows(levels.links(without_level2_df)),
        [(1, "A", 10, "C", 3), (1, "A", 10, "A", 0)],
    )


def test_nodes_are_numbered_by_level_and_first_appearance(spark, any_group_size):
    steps_df = levels.explode_path_steps(
        inspect_csv_headers(
            spark, LEVEL_PATHS_CSV, "level1_table,level2_table,count\nD,,1"
        )
    )
    assert collect_rows(levels.build_nodes(steps_df).orderBy("node_id")) == [
        (1, "A", 0, 0, 5),
        (1, "D", 1, 0, 0),
        (2, "B", 2, 5, 12),
        (2, "B ", 3, 0, 0),
        (10, "C", 4, 5, 0),
        (10, "A", 5, 0, 0),
        (10, "D", 6, 7, 0),
    ]
    first_levels = dict(
        collect_rows(levels.find_first_occurrences(steps_df), "name", "level")
    )
    assert first_levels == {"A": 1, "B": 2, "B ": 2, "C": 10, "D": 10}


def test_invalid_level_files_are_reported_with_rejection_reason(spark, tmp_path):
    files_df = inspect_csv_headers(
        spark,
        LEVEL_PATHS_CSV,
        None,
        "level1_table,level2_table,total\nA,B,1",
        "level1_table,count\nA,1",
    )
    assert levels.export_links(files_df, str(tmp_path)).count() == 5
    assert_rows_equal(
        collect_rows(read_csv(spark, f"{tmp_path}/rejected")),
        [
            ("2", "no content"),
            ("3", "no count column"),
            ("4", "fewer than two level columns"),
        ],
    )
