import json

import pytest

from martwatch.plans.lineage import catalog, exports, queries
from martwatch.plans.lineage.documents import (
    CATALOG,
    MANIFEST,
    RUN_RESULTS,
    get_last_two_documents,
    get_latest_documents,
)
from martwatch.plans.lineage.graphs import DependencyGraph
from martwatch.plans.lineage.relationships import (
    extract_relationships,
    build_table_lineage,
)
from martwatch.plans.lineage.results import compute_result_metrics
from martwatch.sources.text_files import read_csv
from tests.building import make_df, project_files
from tests.comparing import assert_rows_equal, collect_rows

# Maps each star schema model to its direct upstream dependencies.
STAR_SCHEMA_MODELS = {
    "stg_customers": ["customers"],
    "stg_products": ["products"],
    "stg_orders": ["orders"],
    "stg_order_items": ["order_items"],
    "stg_payments": ["payments"],
    "dim_customers": ["stg_customers"],
    "dim_products": ["stg_products"],
    "fact_orders": ["stg_orders", "stg_order_items", "dim_customers"],
    "fact_order_items": ["stg_order_items", "fact_orders", "dim_products"],
}
SOURCES = ["customers", "products", "orders", "order_items", "payments"]


def make_manifest(models, sources=(), **extra_nodes):
    nodes = {
        name: {
            "resource_type": "model",
            "name": name,
            "package_name": name[:3],
            "depends_on": {"nodes": parents},
        }
        for name, parents in models.items()
    }
    return {
        "nodes": nodes | extra_nodes,
        "sources": {name: {"source_name": "shop", "name": name} for name in sources},
    }


def foreign_key(attached_node, column="id", **target_refs):
    test_metadata = {
        "name": "relationships",
        "kwargs": {"column_name": column, "field": "key"},
    }
    return {
        "resource_type": "test",
        "test_metadata": test_metadata,
        "attached_node": attached_node,
        "column_name": "own",
        **target_refs,
    }


def load_latest_document(spark, file_name, document):
    return get_latest_documents(
        project_files(spark, (1, file_name, document)), file_name
    )


@pytest.fixture(scope="module")
def star(spark):
    return DependencyGraph.from_manifests(
        load_latest_document(
            spark, MANIFEST, make_manifest(STAR_SCHEMA_MODELS, SOURCES)
        )
    )


def test_malformed_latest_document_does_not_fall_back_to_older_versions(spark):
    valid_json = json.dumps({"nodes": {"a": {}}})
    # Two of these synthetic documents are intentionally truncated.
    files_df = project_files(
        spark,
        (1, CATALOG, valid_json),
        (1, CATALOG, valid_json[:-1]),
        (2, CATALOG, valid_json[:9]),
        (2, CATALOG, valid_json),
    )
    assert collect_rows(
        catalog.parse_catalog_entities(get_latest_documents(files_df, CATALOG)),
        "project_id",
        "column_count",
    ) == [(2, 0)]


def test_row_count_must_be_a_whole_number(spark):
    raw_counts = {
        "int": 7,
        "float": 7.0,
        "large": 2**62 + 1,
        "fraction": 7.5,
        "text": "7",
        "flag": True,
        "huge": 1e30,
    }
    document = {
        "sources": {
            name: {"stats": {"row_count": {"value": value}}}
            for name, value in raw_counts.items()
        }
    }
    parsed_counts = dict(
        collect_rows(
            catalog.parse_catalog_entities(
                load_latest_document(spark, CATALOG, document)
            ),
            "unique_id",
            "row_count",
        )
    )
    assert parsed_counts == {
        **dict.fromkeys(raw_counts),
        "int": 7,
        "float": 7,
        "large": 2**62 + 1,
    }


def test_columns_are_sorted_by_index_then_document_order(spark):
    columns = {
        "z": {},
        "y": {"index": 2, "name": "Y"},
        "x": {"index": 10, "name": ""},
        "w": {"index": 2},
        "v": None,
    }
    columns_df = catalog.explode_columns(
        catalog.parse_catalog_entities(
            load_latest_document(spark, CATALOG, {"nodes": {"t": {"columns": columns}}})
        )
    )
    assert_rows_equal(
        collect_rows(columns_df, "position", "column_name"),
        enumerate(["Y", "w", "", "z", "v"], 1),
    )


def test_foreign_keys_resolve_to_first_model_or_source_with_matching_name(spark):
    manifest = make_manifest(
        {"child": ["unknown", "unknown"]},
        ["orders"],
        seed={"resource_type": "seed", "name": "parent"},
        z_first={"resource_type": "model", "name": "parent"},
        a_second={"resource_type": "model", "name": "parent"},
        by_object=foreign_key("child", refs=[{"name": "parent"}, {"name": "child"}]),
        by_list=foreign_key("child", "", refs=[["package", "parent"]]),
        by_source=foreign_key("child", refs=[], sources=[["shop", "orders"]]),
        no_fallback=foreign_key(
            "child", refs=[{"name": "orders"}], sources=[["shop", "orders"]]
        ),
        unattached=foreign_key(None, refs=[{"name": "parent"}]),
    )
    assert_rows_equal(
        collect_rows(
            extract_relationships(load_latest_document(spark, MANIFEST, manifest)).drop(
                "project_id"
            )
        ),
        [
            ("lineage", "unknown", None, "child", None),
            ("lineage", "unknown", None, "child", None),
            ("foreign_key", "child", "id", "z_first", "key"),
            ("foreign_key", "child", "own", "z_first", "key"),
            ("foreign_key", "child", "id", "orders", "key"),
        ],
    )


def test_table_lineage_traverses_views_and_stops_at_tables(spark, any_group_size):
    entity_rows = [
        ("a", "source", None),
        ("b", "node", "base table"),
        ("c", "node", "BASE TABLE"),
        ("v", "node", "BASE TABLE "),
    ]
    entities_df = make_df(
        spark,
        "project_id int, unique_id string, kind string, entity_type string",
        [(1, *row) for row in entity_rows],
    )
    manifest = make_manifest(
        {
            "v": ["a", "uncatalogued"],
            "uncatalogued": ["v"],
            "a": ["v"],
            "b": ["uncatalogued", "v"],
            "c": ["b"],
        },
        kept=foreign_key("c", refs=[["c"]]),
        lost=foreign_key("v", refs=[["c"]]),
    )
    lineage = build_table_lineage(
        entities_df,
        extract_relationships(load_latest_document(spark, MANIFEST, manifest)),
    )
    assert_rows_equal(
        collect_rows(lineage.edges, "kind", "from_id", "to_id"),
        [("lineage", "a", "b"), ("lineage", "b", "c"), ("foreign_key", "c", "c")],
    )
    assert collect_rows(lineage.dropped, "unique_id") == [("v",)]
    assert lineage.report() == {"kept": 3, "dropped": 1, "edges": 3}


def test_star_schema_edge_counts_and_top_hubs(star):
    assert (star.vertices.count(), star.edges().count()) == (14, 13)
    assert star.restrict(include_sources=False).edges().count() == 8
    assert collect_rows(star.restrict("fac").edges(), "src", "dst") == [
        ("fact_orders", "fact_order_items")
    ]
    assert_rows_equal(
        collect_rows(star.hubs(2), "position", "name", "degree"),
        [(1, "fact_orders", 4), (2, "fact_order_items", 3)],
    )


@pytest.mark.parametrize(
    ("selector", "selected"),
    [
        ("dim_customers", {"dim_customers"}),
        ("+dim_customers", {"customers", "stg_customers", "dim_customers"}),
        ("dim_customers+", {"dim_customers", "fact_orders", "fact_order_items"}),
        ("+dim_p*+", {"products", "stg_products", "dim_products", "fact_order_items"}),
        ("*orders", {"stg_orders", "fact_orders"}),
    ],
)
def test_selectors(star, selector, selected):
    assert {name for (name,) in collect_rows(star.select(selector), "name")} == selected


def test_star_schema_reach_counts_and_failure_impact(spark, star, any_group_size):
    counts = {name: tuple(rest) for _, name, *rest in collect_rows(star.reach_counts())}
    assert (counts["fact_order_items"], counts["fact_orders"], counts["payments"]) == (
        (11, 0, 4),
        (7, 1, 3),
        (0, 1, 0),
    )
    failures_df = make_df(
        spark,
        "project_id bigint, unique_id string",
        [(1, "stg_orders"), (1, "fact_orders"), (1, "a test")] * 2,
    )
    assert_rows_equal(
        collect_rows(star.impact_of(failures_df).drop("project_id")),
        [
            ("stg_orders", "fact_orders", 1, True),
            ("stg_orders", "fact_order_items", 2, False),
            ("fact_orders", "fact_order_items", 1, False),
        ],
    )


def test_er_model_export_nests_columns_and_reports_projects_without_catalog(
    spark, tmp_path, caplog
):
    catalog_doc = {
        "nodes": {
            "b": {
                "metadata": {"name": "b"},
                "columns": {"id": {"index": 1, "type": "int"}},
            }
        }
    }
    files_df = project_files(
        spark,
        (1, CATALOG, catalog_doc),
        (1, MANIFEST, make_manifest({"b": ["a"]})),
        (2, CATALOG, {}),
        (3, CATALOG, "[]"),
        (4, MANIFEST, make_manifest({"b": ["a"]})),
    )
    summary_df = exports.export_er_models(files_df, str(tmp_path))
    assert_rows_equal(
        collect_rows(summary_df), [(1, True, 1, 0, 1, 1, 0), (2, False, 0, 0, 0, 0, 0)]
    )
    lines = [
        line
        for path in (tmp_path / "models").glob("*.json")
        for line in path.read_text().splitlines()
    ]
    populated_model, empty_model = sorted(
        map(json.loads, lines), key=lambda model: model["project_id"]
    )
    assert populated_model["entities"][0]["columns"] == [
        {"index": 1, "name": "id", "type": "int", "comment": None}
    ]
    assert (len(populated_model["relationships"]), empty_model) == (
        1,
        {"project_id": 2, "entities": [], "relationships": []},
    )
    for name in ("entities", "columns", "relationships"):
        assert collect_rows(read_csv(spark, f"{tmp_path}/{name}"), "project_id") == [
            ("1",)
        ]
    rejected_rows = collect_rows(
        read_csv(spark, f"{tmp_path}/rejected"), "project_id", "reason"
    )
    assert_rows_equal(
        rejected_rows, [("3", "not a complete JSON object"), ("4", "missing")]
    )
    assert "2 projects have no readable catalog" in caplog.text


def test_graph_export_writes_vertices_and_edges(spark, tmp_path):
    files_df = project_files(
        spark,
        (1, MANIFEST, make_manifest(STAR_SCHEMA_MODELS, SOURCES)),
        (2, MANIFEST, None),
    )
    assert (
        exports.export_graphs(files_df, str(tmp_path), include_sources=False).count()
        == 8
    )
    vertices_df = read_csv(spark, f"{tmp_path}/vertices")
    assert (vertices_df.columns, vertices_df.count()) == (
        ["project_id", "id", "name", "kind", "schema", "package"],
        9,
    )
    assert [
        read_csv(spark, f"{tmp_path}/{name}").count() for name in ("edges", "rejected")
    ] == [8, 1]


def test_result_metrics_use_defaults_for_missing_fields(spark, tmp_path):
    results = [
        {"unique_id": "model.p.a", "status": "success", "execution_time": 1.5},
        {"status": None},
    ]
    files_df = project_files(
        spark,
        (1, RUN_RESULTS, {"results": results}),
        (1, RUN_RESULTS, {}),
        (1, RUN_RESULTS, "{"),
    )
    metrics_df = exports.export_result_metrics(files_df, str(tmp_path))
    assert_rows_equal(
        collect_rows(metrics_df.filter("position > 0").drop("file_id")),
        [
            (1, "ModelExecutionTime", 1.5, "Seconds", "a", "model", None),
            (1, "ModelStatus", 1.0, "Count", "a", None, "success"),
            (2, "ModelExecutionTime", 0.0, "Seconds", "unknown", "unknown", None),
            (2, "ModelStatus", 0.0, "Count", "unknown", None, "unknown"),
        ],
    )
    assert collect_rows(metrics_df.filter("file_id = 2"), "value") == [(0.0,)] * 5
    assert collect_rows(read_csv(spark, f"{tmp_path}/rejected"), "file_id") == [("3",)]


def test_non_object_json_entries_do_not_affect_valid_entries(spark):
    non_objects = {
        "text": "x",
        "number": 1,
        "list": [{"resource_type": "model"}],
        "nothing": None,
    }
    valid_node = {
        "metadata": {"name": "good"},
        "columns": {"id": {"index": 1}, **non_objects},
    }
    files_df = project_files(
        spark,
        (1, CATALOG, {"nodes": {"good": valid_node, **non_objects}}),
        (1, MANIFEST, make_manifest({"a": [], "b": ["a"]}, **non_objects)),
        (
            1,
            RUN_RESULTS,
            {"results": ["x", {"unique_id": "model.p.a", "status": "error"}]},
        ),
    )
    entities_df = catalog.parse_catalog_entities(
        get_latest_documents(files_df, CATALOG)
    )
    assert_rows_equal(
        collect_rows(entities_df, "unique_id", "name"),
        [("good", "good"), *((key, None) for key in non_objects)],
    )
    assert_rows_equal(
        collect_rows(catalog.explode_columns(entities_df), "position", "column_name"),
        enumerate(["id", *non_objects], 1),
    )
    graph = DependencyGraph.from_manifests(get_latest_documents(files_df, MANIFEST))
    assert_rows_equal(
        collect_rows(graph.build_order(), "unique_id", "wave"), [("a", 0), ("b", 1)]
    )
    totals = dict(
        collect_rows(
            compute_result_metrics(get_latest_documents(files_df, RUN_RESULTS)),
            "metric_name",
            "value",
        )
    )
    assert (totals["ModelsTotal"], totals["ModelsFailed"]) == (2, 1)


def test_build_order_distinguishes_cycles_from_blocked_models(spark):
    models = {
        "alone": ["unknown"],
        "a": ["s"],
        "b": ["s", "a"],
        "x": ["y", "b"],
        "y": ["x"],
        "z": ["y"],
        "o": ["o"],
    }
    files_df = project_files(spark, (1, MANIFEST, make_manifest(models, ["s"])))
    build_order_df = DependencyGraph.from_manifests(
        get_latest_documents(files_df, MANIFEST)
    ).build_order()
    assert {
        name: level if status == "buildable" else status
        for _, name, _, status, level in collect_rows(build_order_df)
    } == {
        **{"alone": 0, "s": 0, "a": 1, "b": 2},
        **{"x": "cycle", "y": "cycle", "o": "cycle", "z": "blocked"},
    }


def test_folder_import_is_incremental_and_produces_job_input(spark, tmp_path, caplog):
    def write_project_file(path, text):
        (tmp_path / "projects" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "projects" / path).write_text(text, newline="")

    def run_import():
        summary_rows = collect_rows(
            queries.project_folders_import(
                spark, f"{tmp_path}/projects", f"{tmp_path}/inputs"
            )
        )
        return summary_rows, spark.read.parquet(
            f"{tmp_path}/inputs/project_files.parquet"
        )

    # Synthetic documents; the second is intentionally truncated.
    results_json = '{\r\n"results": [1, {}, "é"], "nodes": {"a": 1}}\r\n'
    truncated_json = '{"nodes": {'
    write_project_file(f"7/{RUN_RESULTS}", results_json)
    write_project_file(f"7/target/{MANIFEST}", truncated_json)
    for _ in range(2):
        summary_rows, stored_df = run_import()
        assert_rows_equal(
            summary_rows,
            [
                (7, RUN_RESULTS, len(results_json) + 1, True, 3),
                (7, MANIFEST, 11, False, None),
            ],
        )
        assert_rows_equal(
            collect_rows(stored_df, "content"), [(results_json,), (truncated_json,)]
        )
    assert (
        "1 documents are not complete JSON objects, such as project 7's manifest.json"
        in caplog.text
    )

    write_project_file(
        f"7/target/{MANIFEST}", json.dumps(make_manifest({"a": ["s"]}, ["s"]), indent=2)
    )
    summary_rows, stored_df = run_import()
    assert (len(summary_rows), stored_df.select("file_id").distinct().count()) == (2, 3)
    build_order_df = queries.model_build_order(spark, f"{tmp_path}/inputs")
    assert_rows_equal(
        collect_rows(build_order_df, "project_id", "unique_id", "wave"),
        [(7, "s", 0), (7, "a", 1)],
    )


def test_schema_drift_compares_latest_two_catalogs_when_both_are_valid(spark):
    def make_catalog(**column_types):
        return {
            "nodes": {
                "t": {
                    "columns": {
                        name: {"type": data_type}
                        for name, data_type in column_types.items()
                    }
                }
            }
        }

    # Synthetic documents; one is intentionally truncated.
    versions = {
        1: [
            make_catalog(old="int"),
            make_catalog(same="int", wider="int", gone=None),
            make_catalog(same="int", wider="long"),
        ],
        2: [{}, make_catalog(new="text")],
        3: [make_catalog(a="int"), '{"nodes": {'],
        4: [make_catalog(only="int")],
    }
    files_df = project_files(
        spark,
        *(
            (project_id, CATALOG, doc)
            for project_id, docs in versions.items()
            for doc in docs
        ),
    )
    assert_rows_equal(
        collect_rows(
            catalog.detect_column_changes(
                get_last_two_documents(files_df, CATALOG)
            ).drop("unique_id")
        ),
        [
            (1, "wider", "retyped", "int", "long"),
            (1, "gone", "removed", None, None),
            (2, "new", "added", None, "text"),
        ],
    )
