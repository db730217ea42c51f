import shutil
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from martwatch.operators.history import current_rows, settle_versions
from martwatch.plans.warehouse import balances, build, dimensions, facts, queries
from martwatch.plans.warehouse.dimensions import (
    CUSTOMER_CONTACTS,
    CUSTOMERS,
    DimensionTable,
)
from martwatch.plans.warehouse.loading import load_delivery
from martwatch.plans.warehouse.staging import NATURAL_KEYS, get_earlier_extracts
from martwatch.sources.commits import CommitLog
from martwatch.sources.inputs import read_input
from martwatch.sources.table import SchemaMismatchError, Table
from tests.building import NOW, ago, make_df, write_inputs
from tests.comparing import assert_rows_equal, collect_rows


class SimulatedCrash(Exception):
    """Raised to simulate an application crash at a critical point."""


def stop(*_, **__):
    raise SimulatedCrash


@pytest.fixture(scope="module")
def source(data_root):
    return f"{data_root}/sf0.001"


def day(day_of_month):
    return date(2025, 3, day_of_month)


def make_customers(spark, *rows):
    """Build a customer DataFrame from (day, customer ID, other columns) tuples, assigning row IDs in order."""
    records = [
        {"row_id": row_id, "extract_date": day(d), "customer_id": key, **attributes}
        for row_id, (d, key, attributes) in enumerate(rows)
    ]
    return make_df(spark, "src_customers", records)


def test_change_detection_compares_extract_with_current_version(spark):
    extracts_df = make_customers(
        spark,
        (1, "hidden by null", {"city": "A"}),
        (2, "hidden by null", {"city": None}),
        (3, "hidden by null", {"city": "B"}),
        (1, "from null", {"city": None}),
        (2, "from null", {"city": "A"}),
        (1, "clock", {"updated_at": ago(days=5)}),
        (2, "clock", {"updated_at": ago(days=9)}),
        (3, "clock", {"updated_at": ago(days=7)}),
        (4, "clock", {"updated_at": ago(days=1)}),
        (1, "twice", {"city": "A"}),
        (4, "twice", {"city": "B"}),
        (4, "twice", {"city": "a"}),
    )
    history_df = dimensions.build_full_history(extracts_df, CUSTOMERS)
    assert_rows_equal(
        collect_rows(
            history_df,
            "customer_id",
            "city",
            "effective_date",
            "end_date",
            "is_current",
        ),
        [
            ("hidden by null", "A", day(1), day(3), "N"),
            ("hidden by null", "B", day(3), None, "Y"),
            ("from null", None, day(1), None, "Y"),
            ("clock", None, day(1), day(4), "N"),
            ("clock", None, day(4), None, "Y"),
            ("twice", "A", day(1), day(4), "N"),
            ("twice", "a", day(4), None, "Y"),
        ],
    )


def test_merging_delta_into_previous_dimension_matches_full_history(spark, source):
    extracts_df = read_input(spark, source, "src_customers")
    previous_df = dimensions.build_full_history(
        get_earlier_extracts(extracts_df), CUSTOMERS
    )
    delta_df = dimensions.compute_latest_extract_delta(extracts_df, CUSTOMERS).drop(
        "change_kind"
    )
    merged_df = settle_versions(previous_df.unionByName(delta_df), CUSTOMERS)
    assert_rows_equal(
        collect_rows(merged_df),
        collect_rows(dimensions.build_full_history(extracts_df, CUSTOMERS)),
    )


def test_incremental_load_matches_full_load_after_crash(
    spark, source, tmp_path, monkeypatch
):
    monkeypatch.setattr(dimensions, "EXTRACTS_PER_COMMIT", 1)
    extracts_df = read_input(spark, source, "src_customers")
    rows_before_crash = collect_rows(
        DimensionTable(spark, str(tmp_path), CUSTOMERS).load_extracts(
            get_earlier_extracts(extracts_df)
        )
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(CommitLog, "write", stop)
        DimensionTable(spark, str(tmp_path), CUSTOMERS).load_extracts(extracts_df)
    reopened = DimensionTable(spark, str(tmp_path), CUSTOMERS)
    assert_rows_equal(collect_rows(reopened.read()), rows_before_crash)
    assert_rows_equal(
        collect_rows(reopened.load_extracts(extracts_df)),
        collect_rows(dimensions.build_full_history(extracts_df, CUSTOMERS)),
    )
    files = set(tmp_path.rglob("*"))
    reopened.load_extracts(extracts_df)
    assert set(tmp_path.rglob("*")) == files
    assert {path.parent.name for path in tmp_path.rglob("*.parquet")} == {
        "is_current=Y",
        "is_current=N",
    }


def test_out_of_order_extract_is_rejected(spark, tmp_path):
    dimension = DimensionTable(spark, str(tmp_path), CUSTOMERS)
    dimension.load_extracts(make_customers(spark, (5, "a", {})))
    with pytest.raises(ValueError, match="2025-03-04 is older"):
        dimension.load_extracts(make_customers(spark, (5, "a", {}), (4, "a", {})))


def test_version_history_is_queryable_until_full_refresh(spark, tmp_path):
    extracts_df = make_customers(
        spark, (1, "a", {"city": "A"}), (1, "gone", {}), (2, "a", {"city": "B"})
    )
    dimension = DimensionTable(spark, str(tmp_path), CUSTOMERS)
    dimension.load_extracts(extracts_df)
    assert_rows_equal(
        collect_rows(dimension.versions(["a"]), "city", "position", "versions"),
        [("B", 1, 2), ("A", 2, 2)],
    )
    assert_rows_equal(
        collect_rows(dimension.versions(current_only=True), "customer_id", "versions"),
        [("a", 2), ("gone", 1)],
    )
    assert collect_rows(
        dimension.full_refresh(extracts_df), "city", "effective_date", "is_current"
    ) == [("B", day(2), "Y")]


def test_apply_changes_is_null_safe_and_idempotent(spark, tmp_path, any_group_size):
    changes_df = make_customers(
        spark,
        (1, "a", {"city": "New York"}),
        (1, "a", {"city": "New York", "status": "inactive", "updated_at": NOW}),
        (2, "a", {"city": "Los Angeles"}),
        (2, "a", {"city": None}),
        (3, "a", {"city": None}),
        (3, "b", {}),
        (4, "a", {"city": "New York"}),
    )
    dimension = DimensionTable(spark, str(tmp_path), CUSTOMER_CONTACTS)
    for batch_filter in ("row_id < 3", "row_id > 0", "true"):
        current_keys = collect_rows(
            current_rows(dimension.apply_changes(changes_df.filter(batch_filter))),
            "customer_id",
        )
        assert len(current_keys) == len(set(current_keys))
    assert_rows_equal(
        collect_rows(
            dimension.read(), "row_id", "effective_date", "end_date", "is_current"
        ),
        [
            (0, day(1), day(2), "N"),
            (2, day(2), day(2), "N"),
            (3, day(2), day(4), "N"),
            (5, day(3), None, "Y"),
            (6, day(4), None, "Y"),
        ],
    )


def test_landing_files_are_ingested_exactly_once(spark, source, tmp_path):
    landing_dir = tmp_path / "landing"
    for name in NATURAL_KEYS:
        (landing_dir / f"{name}.parquet").mkdir(parents=True)
        shutil.copyfile(
            f"{source}/{name}.parquet", landing_dir / f"{name}.parquet/first.parquet"
        )
    orders = pq.read_table(f"{source}/src_orders.parquet")

    def load_and_count_rows(source_dir):
        return dict(
            collect_rows(
                queries.source_tables_load(spark, source_dir, f"{tmp_path}/stored"),
                "table_name",
                "row_count",
            )
        )

    initial_counts = load_and_count_rows(str(landing_dir))
    assert load_and_count_rows(f"{landing_dir.as_uri()}/") == initial_counts
    pq.write_table(
        orders.slice(0, 10), landing_dir / "src_orders.parquet/added.parquet"
    )
    pq.write_table(
        pq.read_table(f"{source}/src_payments.parquet")[:3],
        landing_dir / "src_payments.parquet/first.parquet",
    )
    assert load_and_count_rows(str(landing_dir)) == initial_counts | {
        "orders": initial_counts["orders"] + 10,
        "payments": initial_counts["payments"] + 3,
    }


def test_selectors_include_upstream_and_downstream_models():
    assert build.select_models(["dim_customers+"]) == [
        "dim_customers",
        "fact_orders",
        "fact_order_items",
    ]
    assert build.select_models(["+dim_products+"]) == [
        "stg_products",
        "dim_products",
        "fact_order_items",
    ]
    assert build.select_models(["fact_orders", "*_payments"]) == [
        "stg_payments",
        "fact_orders",
    ]
    with pytest.raises(ValueError, match="matches none"):
        build.select_models(["fact_order?"])


def test_selective_run_updates_only_selected_models_and_is_idempotent(spark, tmp_path):
    def write_extracts(*days):
        return write_inputs(
            tmp_path / "in",
            src_customers=[
                {
                    "row_id": d,
                    "extract_date": day(d),
                    "customer_id": "c",
                    "city": str(d),
                }
                for d in days
            ],
            src_products=[
                {"row_id": d, "extract_date": day(d), "product_id": "p", "name": str(d)}
                for d in days
            ],
            src_orders=[("o1", "c"), ("o2", None)],
            src_order_items=[("i", "o1", "p")],
        )

    def run_models(source, *selectors):
        return collect_rows(
            queries.warehouse_selective_run(spark, source, f"{tmp_path}/out", selectors)
        )

    assert {row[0]: row[2:] for row in run_models(write_extracts(1), "+fact_*")}[
        "fact_orders"
    ] == (0, 2, 2, 0)
    product_files = set((tmp_path / "out/dim_products").rglob("*"))
    assert_rows_equal(
        run_models(write_extracts(1, 2), "dim_customers+"),
        [
            ("dim_customers", True, 1, 2, 2, 1),
            ("dim_products", False, 1, 1, 0, 0),
            ("fact_orders", True, 2, 2, 1, 1),
            ("fact_order_items", True, 1, 1, 0, 0),
        ],
    )
    assert {row[4:] for row in run_models(write_extracts(1, 2), "dim_customers+")} == {
        (0, 0)
    }
    assert set((tmp_path / "out/dim_products").rglob("*")) == product_files
    assert Table(spark, f"{tmp_path}/out/test_report").read().count() == 12


def test_schema_mismatch_in_one_table_rejects_entire_delivery(spark, source, tmp_path):
    for name in NATURAL_KEYS:
        table = pq.read_table(f"{source}/{name}.parquet")
        pq.write_table(
            table.drop_columns("amount") if name == "src_payments" else table,
            tmp_path / f"{name}.parquet",
        )
    with pytest.raises(SchemaMismatchError, match="src_payments: missing .*amount"):
        load_delivery(spark, str(tmp_path), str(tmp_path / "stored"))
    assert not (tmp_path / "stored").exists()


def test_facts_reference_current_dimension_and_order_surrogate_keys(spark):
    history_df = dimensions.build_full_history(
        make_customers(spark, (1, "c", {"city": "A"}), (2, "c", {"city": "B"})),
        CUSTOMERS,
    )
    products_df = dimensions.build_full_history(
        make_df(spark, "src_products", [(-5, day(1), "p")]), dimensions.PRODUCTS
    )
    orders_df = make_df(
        spark, "src_orders", [("o1", "c"), ("o1", "unknown"), ("o2", None)]
    )
    items_df = make_df(
        spark,
        "src_order_items",
        [("i1", "o1", "p"), ("i2", "unknown", None), ("i2", None, "unknown")],
    )
    customer_sk = current_rows(history_df).first().customer_sk
    product_sk = products_df.first().product_sk
    assert product_sk >= 0
    order_facts_df = facts.build_order_facts(
        facts.profile_orders(orders_df), items_df, history_df
    )
    assert_rows_equal(
        collect_rows(order_facts_df, "order_id", "customer_sk", "total_items"),
        [("o1", customer_sk, 1), ("o1", None, 1), ("o2", None, 0)],
    )
    order_sk = dict(collect_rows(order_facts_df, "order_id", "order_sk"))["o1"]
    item_facts_df = facts.build_order_item_facts(
        facts.profile_items(items_df), order_facts_df, products_df
    )
    assert_rows_equal(
        collect_rows(item_facts_df, "order_item_id", "order_sk", "product_sk"),
        [("i1", order_sk, product_sk)] * 2 + [("i2", None, None)] * 2,
    )


def test_as_of_join_uses_customer_version_valid_on_order_date(spark):
    history_df = dimensions.build_full_history(
        make_customers(spark, (2, "c", {"city": "A"}), (4, "c", {"city": "B"})),
        CUSTOMERS,
    )
    expected_cities = {
        ("c", datetime(2025, 3, 1, 23, 59)): None,
        ("c", datetime(2025, 3, 2)): "A",
        ("c", datetime(2025, 3, 3, 23, 59)): "A",
        ("c", datetime(2025, 3, 4)): "B",
        ("c", None): None,
        ("unknown", NOW): None,
        (None, NOW): None,
    }
    joined_df = facts.join_customers_as_of_order_date(
        make_df(spark, "src_orders", [("o", *order) for order in expected_cities] * 2),
        history_df,
    )
    assert_rows_equal(
        collect_rows(joined_df, "customer_id", "order_date", "city"),
        [(*order, expected_cities[order]) for order in expected_cities] * 2,
    )


def test_order_totals_and_payments_handle_nulls_as_documented(spark):
    source_totals = {"exact": Decimal(3), "no items": None, "wrong": Decimal(1)}
    orders_df = make_df(
        spark,
        "src_orders",
        [
            {"order_id": order_id, "total_amount": total}
            for order_id, total in source_totals.items()
        ],
    )
    line_items = [
        ("exact", Decimal(5)),
        ("exact", Decimal(-2)),
        ("exact", None),
        ("wrong", None),
        (None, Decimal(9)),
    ]
    items_df = make_df(spark, "order_id string, line_total decimal(10,2)", line_items)
    assert_rows_equal(
        collect_rows(
            facts.recompute_order_totals(orders_df, items_df),
            "order_id",
            "total_amount",
            "changed",
        ),
        [("exact", 3, False), ("no items", None, False), ("wrong", None, True)],
    )
    order_statuses_df = make_df(
        spark,
        "src_orders",
        [
            {"order_id": str(status), "order_status": status}
            for status in ("pending", "Pending", None)
        ],
    )
    payment_attempts = [
        ("None", "failed", Decimal(7)),
        ("None", "completed", Decimal(7)),
        ("None", "completed", None),
    ]
    payments_df = make_df(
        spark,
        "order_id string, payment_status string, amount decimal(10,2)",
        payment_attempts,
    )
    payable_df = facts.get_payable_orders(order_statuses_df, payments_df)
    assert_rows_equal(
        collect_rows(payable_df, "order_id", "payment_count", "paid_amount"),
        [("None", 3, 7), ("Pending", 0, 0)],
    )


@pytest.fixture
def valuations(spark):
    rows = [
        (1, "single", "CORE", 1, "CASH_BALANCE"),
        (2, "three", "CORE", 1, "CASH_BALANCE"),
        (3, "three", "CORE", 3, "CASH_BALANCE"),
        (4, "three", "CORE", None, "CASH_BALANCE"),
        (5, "three", "CORE", 9, "HOLDING"),
        (6, "tied", "CORE", 2, "CASH_BALANCE"),
        (7, "tied", "CORE", 2, "CASH_BALANCE"),
        (8, "no source", None, 1, "CASH_BALANCE"),
        (9, "no source", None, 2, "CASH_BALANCE"),
    ]
    flagged_rows = [
        (
            valuation_id,
            account,
            "BOOK",
            system,
            d and day(d),
            valuation_type,
            None,
            "Y",
            "Y",
        )
        for valuation_id, account, system, d, valuation_type in rows
    ]
    return make_df(spark, "valuations", flagged_rows)


@pytest.mark.parametrize(
    ("keep_one", "demoted"), [(False, [2, 6, 7]), (True, [2, 4, 6, 8])]
)
def test_latest_flag_is_cleared_once_for_superseded_balances(
    spark, valuations, tmp_path, keep_one, demoted
):
    table = Table(spark, str(tmp_path))
    expected = [
        (
            (valuation_id, "N", NOW)
            if valuation_id in demoted
            else (valuation_id, "Y", None)
        )
        for valuation_id in range(1, 10)
    ]
    for started_at in (NOW, ago(days=-1)):
        updated_df = balances.update_latest_flags(
            table, valuations, started_at, keep_one
        )
        assert_rows_equal(
            collect_rows(
                updated_df, "valuation_id", "is_latest_balance", "updated_time_stamp"
            ),
            expected,
        )


def test_balance_update_rerun_modifies_only_newly_superseded_rows(
    spark, valuations, tmp_path
):
    def run_update(rows, now):
        source = write_inputs(tmp_path / "in", valuations=rows)
        return set(
            collect_rows(
                queries.latest_balance_update(spark, source, f"{tmp_path}/out", now)
            )
        )

    initial_rows = collect_rows(valuations)
    tomorrow = ago(days=-1)
    initial_result = run_update(initial_rows, NOW)
    assert run_update(initial_rows, tomorrow) == initial_result
    new_balance = (
        10,
        "single",
        "BOOK",
        "CORE",
        day(2),
        "CASH_BALANCE",
        None,
        "Y",
        "Y",
        None,
    )
    assert run_update([*initial_rows, new_balance], tomorrow) - initial_result == {
        new_balance,
        (*initial_rows[0][:-2], "N", tomorrow),
    }


def test_ranking_yields_one_latest_balance_per_series(valuations, any_group_size):
    rank_by_id = dict(
        collect_rows(balances.rank_balances(valuations), "valuation_id", "position")
    )
    assert rank_by_id == {1: 1, 3: 1, 2: 2, 4: 3, 7: 1, 6: 2, 9: 1, 8: 2}
