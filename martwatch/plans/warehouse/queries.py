"""Entry points for warehouse jobs that read from an input directory.

Jobs write their tables to `target`, which defaults to a new subdirectory of the shared workspace.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martwatch.operators.quality import profile_nulls, violations
from martwatch.plans.defaults import report_time
from martwatch.plans.warehouse import balances, checks, facts
from martwatch.plans.warehouse.build import MARTS, WarehouseBuild
from martwatch.plans.warehouse.dimensions import (
    CUSTOMER_CONTACTS,
    CUSTOMERS,
    PRODUCTS,
    DimensionTable,
    build_full_history,
    compute_latest_extract_delta,
)
from martwatch.plans.warehouse.loading import load_delivery
from martwatch.plans.warehouse.staging import SourceFolder, stage_source
from martwatch.sources.inputs import read_input
from martwatch.sources.table import Table
from martwatch.sources.workspace import generate_temp_path


def source_tables_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    delivery_id: str | None = None,
) -> DataFrame:
    """Ingest new files from the five inputs and return each table's row count and time range."""
    return load_delivery(
        spark, source, target or generate_temp_path(spark, "sources"), delivery_id
    )


def warehouse_build(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build and test the star schema, and return the row count of each of its nine models."""
    warehouse = WarehouseBuild(
        spark,
        SourceFolder(spark, source),
        target or generate_temp_path(spark, "warehouse"),
    )
    return warehouse.build().select("model", "layer", "row_count")


def warehouse_selective_run(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    selectors: Collection[str] = (),
) -> DataFrame:
    """Bring the models that selectors such as `dim_customers+` pick up to date, and show how each table changed."""
    return WarehouseBuild(
        spark,
        SourceFolder(spark, source),
        target or generate_temp_path(spark, "warehouse"),
        selectors,
    ).update()


def warehouse_test_report(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the dimension and fact tables, and return the results of their sixteen data tests."""
    warehouse = WarehouseBuild(
        spark,
        SourceFolder(spark, source),
        target or generate_temp_path(spark, "warehouse"),
        MARTS,
    )
    warehouse.build()
    return warehouse.table("test_report").read()


def dim_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the customer extracts into the SCD Type 2 customer dimension."""
    dimension = DimensionTable(
        spark, target or generate_temp_path(spark, "dim_customers"), CUSTOMERS
    )
    return dimension.load_extracts(read_input(spark, source, "src_customers"))


def dim_products(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the product extracts into the SCD Type 2 product dimension, excluding stock levels."""
    dimension = DimensionTable(
        spark, target or generate_temp_path(spark, "dim_products"), PRODUCTS
    )
    return dimension.load_extracts(read_input(spark, source, "src_products"))


def dim_customers_full_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the customer dimension from the latest extract only."""
    dimension = DimensionTable(
        spark, target or generate_temp_path(spark, "dim_customers"), CUSTOMERS
    )
    return dimension.full_refresh(read_input(spark, source, "src_customers"))


def dim_customers_delta(spark: SparkSession, source: str) -> DataFrame:
    """Return the customer versions expired or inserted by the latest extract."""
    return compute_latest_extract_delta(
        read_input(spark, source, "src_customers"), CUSTOMERS
    )


def dim_products_delta(spark: SparkSession, source: str) -> DataFrame:
    """Return the product versions expired or inserted by the latest extract."""
    return compute_latest_extract_delta(
        read_input(spark, source, "src_products"), PRODUCTS
    )


def customer_change_apply(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply each customer row as a CDC record to a dimension that tracks contact details only."""
    dimension = DimensionTable(
        spark,
        target or generate_temp_path(spark, "customer_contacts"),
        CUSTOMER_CONTACTS,
    )
    return dimension.apply_changes(read_input(spark, source, "src_customers"))


def customer_version_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    customers: Collection[str] = (),
    current_only: bool = False,
) -> DataFrame:
    """Load the dimension and return name and address history for `customers` (default: all), ranked newest first."""
    dimension = DimensionTable(
        spark, target or generate_temp_path(spark, "dim_customers"), CUSTOMERS
    )
    dimension.load_extracts(read_input(spark, source, "src_customers"))
    scd_columns = ["position", "versions", "effective_date", "end_date", "is_current"]
    attribute_columns = [
        "first_name",
        "last_name",
        "address",
        "city",
        "state",
        "zip_code",
        "status",
    ]
    return dimension.versions(customers, current_only).select(
        "customer_id", *scd_columns, *attribute_columns
    )


def fact_orders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the order fact table with each order row, its item count and its current customer key."""
    sources = SourceFolder(spark, source)
    customers = build_full_history(sources["src_customers"], CUSTOMERS)
    order_facts = facts.build_order_facts(
        facts.profile_orders(sources["src_orders"]),
        sources["src_order_items"],
        customers,
    )
    return Table(spark, target or generate_temp_path(spark, "fact_orders")).replace(
        order_facts
    )


def fact_order_items(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the order item fact table with each item, its order key and its current product key."""
    sources = SourceFolder(spark, source)
    products = build_full_history(sources["src_products"], PRODUCTS)
    items = facts.profile_items(sources["src_order_items"])
    orders = facts.profile_orders(sources["src_orders"])
    item_facts = facts.build_order_item_facts(
        items, orders.with_surrogate_key("order_sk"), products, orders.hot["order_id"]
    )
    return Table(
        spark, target or generate_temp_path(spark, "fact_order_items")
    ).replace(item_facts)


def order_customer_analysis(spark: SparkSession, source: str) -> DataFrame:
    """Return orders with their amount, item count and current customer name."""
    sources = SourceFolder(spark, source)
    customers = build_full_history(sources["src_customers"], CUSTOMERS)
    return facts.join_customer_names(
        sources["src_orders"], sources["src_order_items"], customers
    )


def orders_at_customer_version(spark: SparkSession, source: str) -> DataFrame:
    """Return orders with the customer's city, state and status as of the order date."""
    sources = SourceFolder(spark, source)
    return facts.join_customers_as_of_order_date(
        sources["src_orders"], build_full_history(sources["src_customers"], CUSTOMERS)
    )


def order_totals_update(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the orders with totals recomputed from their items, and return the previous and new totals."""
    sources = SourceFolder(spark, source)
    updated_orders = facts.recompute_order_totals(
        sources["src_orders"], sources["src_order_items"]
    )
    stored_orders = Table(
        spark, target or generate_temp_path(spark, "order_totals")
    ).replace(updated_orders)
    return stored_orders.select(
        "order_id", "previous_amount", "total_amount", "changed"
    )


def payable_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return payable orders with their payment attempt count and amount paid."""
    return facts.get_payable_orders(
        read_input(spark, source, "src_orders"),
        read_input(spark, source, "src_payments"),
    )


def latest_balance_update(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Insert new valuations into the valuations table and clear the latest flag on superseded cash balances."""
    table = Table(spark, target or generate_temp_path(spark, "valuations"))
    return balances.update_latest_flags(
        table, read_input(spark, source, "valuations"), report_time(now)
    )


def latest_balance_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank the flagged cash balances within each series, leaving exactly one flagged as latest."""
    return balances.rank_balances(read_input(spark, source, "valuations"))


def surrogate_key_audit(spark: SparkSession, source: str) -> DataFrame:
    """Compute the legacy warehouse's 32-bit surrogate keys for the sources and report hash collisions."""
    return checks.audit_murmur_collisions(SourceFolder(spark, source))


def unique_key_violations(spark: SparkSession, source: str) -> DataFrame:
    """Return duplicate natural keys in the staged sources."""
    return violations(
        {name: stage_source(df) for name, df in SourceFolder(spark, source).items()},
        checks.SOURCE_KEY_CHECKS,
    )


def not_null_violations(spark: SparkSession, source: str) -> DataFrame:
    """Count the nulls in every column of the five sources."""
    return profile_nulls(SourceFolder(spark, source))


def accepted_value_violations(spark: SparkSession, source: str) -> DataFrame:
    """Return source statuses and payment methods that are not among the accepted values."""
    return violations(SourceFolder(spark, source), checks.SOURCE_VALUE_CHECKS)


def relationship_violations(spark: SparkSession, source: str) -> DataFrame:
    """Return orphaned customer, order and product foreign keys in the sources."""
    return violations(SourceFolder(spark, source), checks.SOURCE_RELATIONSHIP_CHECKS)
