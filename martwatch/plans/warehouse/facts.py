"""Order and order item fact tables, and order analytics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwatch.functions.times import utc_date
from martwatch.operators.history import DimensionSpec, current_rows
from martwatch.operators.joins import (
    HotKeys,
    adaptive_join,
    find_hot_keys,
    lookup_join,
    many_to_many_join,
)
from martwatch.operators.keys import KeyProfile
from martwatch.plans.warehouse.dimensions import CUSTOMERS, PRODUCTS

UNPAYABLE_STATUSES = ("cancelled", "pending")


def get_current_keys(dimension: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return each natural key's current surrogate key and effective date, for fact table lookups."""
    effective_date = F.col("effective_date").alias(
        f"{spec.surrogate.removesuffix('_sk')}_effective_date"
    )
    return current_rows(dimension).select(spec.key, spec.surrogate, effective_date)


def count_items_per_order(items: DataFrame) -> DataFrame:
    """Count item rows per order as `total_items`. Orders without items are omitted."""
    return (
        items.filter(F.isnotnull("order_id"))
        .groupBy("order_id")
        .agg(F.count("*").alias("total_items"))
    )


def profile_orders(orders: DataFrame) -> KeyProfile:
    """Profile the order keys needed by the fact tables in a single pass."""
    return KeyProfile(orders, "order_id", "customer_id")


def profile_items(items: DataFrame) -> KeyProfile:
    """Profile the item keys needed by the order item fact table in a single pass."""
    return KeyProfile(items, "order_item_id", "order_id", "product_id")


def build_order_facts(
    orders: KeyProfile, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build one fact row per order row, with its item count and current customer version, if any."""
    with_sk = orders.with_surrogate_key("order_sk")
    with_item_counts = lookup_join(
        with_sk, count_items_per_order(items), ["order_id"], hot=orders.hot["order_id"]
    )
    with_customer_keys = lookup_join(
        with_item_counts,
        get_current_keys(customers, CUSTOMERS),
        ["customer_id"],
        hot=orders.hot["customer_id"],
    )
    return with_customer_keys.select(
        "order_sk",
        "order_id",
        "customer_sk",
        "customer_effective_date",
        "order_date",
        "order_status",
        "total_amount",
        F.coalesce("total_items", F.lit(0)).alias("total_items"),
        "shipping_city",
        "shipping_state",
        "created_at",
    )


def build_order_item_facts(
    items: KeyProfile,
    orders: DataFrame,
    products: DataFrame,
    hot_order_keys: HotKeys | None = None,
) -> DataFrame:
    """Build one fact row per item row and matching order row, with the current product version, if any.

    `orders` is the order fact table, or orders with `order_sk`. `hot_order_keys` are its skewed order IDs, if known.
    """
    with_sk = items.with_surrogate_key("order_item_sk")
    order_keys = orders.select("order_id", "order_sk")
    with_order_keys = many_to_many_join(
        with_sk, order_keys, "order_id", items.hot["order_id"], hot_order_keys
    )
    with_product_keys = lookup_join(
        with_order_keys,
        get_current_keys(products, PRODUCTS),
        ["product_id"],
        hot=items.hot["product_id"],
    )
    return with_product_keys.select(
        "order_item_sk",
        "order_item_id",
        "order_sk",
        "product_sk",
        "product_effective_date",
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "line_total",
        "discount",
        "created_at",
    )


def join_customer_names(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Enrich orders with item counts and current customer names, dropping orders with no matching customer."""
    customer_names = current_rows(customers).select(
        "customer_id", "first_name", "last_name"
    )
    hot_customer_keys, hot_order_keys = find_hot_keys(
        orders, ["customer_id"], ["order_id"]
    )
    with_names = lookup_join(
        orders, customer_names, ["customer_id"], "inner", hot_customer_keys
    )
    return lookup_join(
        with_names, count_items_per_order(items), ["order_id"], hot=hot_order_keys
    ).select(
        "order_id",
        "first_name",
        "last_name",
        "order_date",
        "total_amount",
        F.coalesce("total_items", F.lit(0)).alias("total_items"),
    )


def join_customers_as_of_order_date(
    orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Point-in-time join each order to the customer version valid on its UTC date, or nulls if there is none.

    The order fact table references the current version, which would attribute past sales to a new address.
    Each customer's versions (at most one per extract) are collected into a single row to avoid join fan-out.
    """
    effective_date = F.col("effective_date").alias("customer_effective_date")
    version = F.struct("customer_sk", effective_date, "city", "state", "status").alias(
        "version"
    )
    histories = customers.groupBy("customer_id").agg(
        F.collect_list(F.struct("effective_date", version)).alias("all")
    )
    candidate_versions = F.filter(
        "all", lambda entry: entry["effective_date"] <= utc_date("order_date")
    )
    with_version = adaptive_join(orders, histories, ["customer_id"]).withColumn(
        "valid", F.array_max(candidate_versions)["version"]
    )
    return with_version.select(
        "order_id", "order_date", "total_amount", "customer_id", "valid.*"
    )


def recompute_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Recompute each order's `total_amount` from its items, adding `previous_amount` and a `changed` flag."""
    totals = items.groupBy("order_id").agg(F.sum("line_total").alias("total_amount"))
    updated_orders = lookup_join(
        orders.withColumnRenamed("total_amount", "previous_amount"),
        totals,
        ["order_id"],
    )
    has_changed = ~F.equal_null("previous_amount", "total_amount")
    return updated_orders.select(
        *orders.columns, "previous_amount", has_changed.alias("changed")
    )


def get_payable_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return orders that are neither cancelled nor pending, with their payment count and amount paid."""
    payable_orders = orders.filter(
        F.isnull("order_status") | ~F.col("order_status").isin(*UNPAYABLE_STATUSES)
    )
    payment_totals = payments.groupBy("order_id").agg(
        F.count("*").alias("payment_count"),
        F.sum(F.when(F.col("payment_status") == "completed", F.col("amount"))).alias(
            "paid_amount"
        ),
    )
    return lookup_join(payable_orders, payment_totals, ["order_id"]).select(
        "order_id",
        "order_date",
        F.col("total_amount").alias("amount"),
        F.coalesce("payment_count", F.lit(0)).alias("payment_count"),
        F.coalesce("paid_amount", F.lit(0)).alias("paid_amount"),
    )
