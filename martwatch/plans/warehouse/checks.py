"""Data quality checks for the marts and sources, and a collision audit for 32-bit hash keys."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwatch.functions.keys import murmur_key
from martwatch.functions.text import coalesce_or_empty
from martwatch.functions.times import format_utc_timestamp
from martwatch.operators.quality import AcceptedValues, NotNull, Relationship, Unique
from martwatch.operators.rows import union_tagged
from martwatch.plans.warehouse.staging import NATURAL_KEYS, Sources

# Data tests run as part of each build.
MART_CHECKS = (
    Unique("dim_customers", "customer_sk"),
    NotNull("dim_customers", "customer_sk"),
    NotNull("dim_customers", "customer_id"),
    AcceptedValues("dim_customers", "is_current", ("Y", "N")),
    Unique("dim_products", "product_sk"),
    NotNull("dim_products", "product_sk"),
    NotNull("dim_products", "product_id"),
    AcceptedValues("dim_products", "is_current", ("Y", "N")),
    Unique("fact_orders", "order_sk"),
    NotNull("fact_orders", "order_sk"),
    NotNull("fact_orders", "order_id"),
    Relationship("fact_orders", "customer_sk", "dim_customers"),
    Unique("fact_order_items", "order_item_sk"),
    NotNull("fact_order_items", "order_item_sk"),
    Relationship("fact_order_items", "order_sk", "fact_orders"),
    Relationship("fact_order_items", "product_sk", "dim_products"),
)

SOURCE_KEY_CHECKS = tuple(Unique(table, key) for table, key in NATURAL_KEYS.items())

# Accepted values for categorical columns in the source systems.
SOURCE_VALUE_CHECKS = (
    AcceptedValues("src_customers", "status", ("active", "inactive")),
    AcceptedValues("src_products", "status", ("active", "discontinued")),
    AcceptedValues(
        "src_orders",
        "order_status",
        ("pending", "processing", "shipped", "delivered", "cancelled"),
    ),
    AcceptedValues(
        "src_payments",
        "payment_method",
        ("credit_card", "debit_card", "paypal", "bank_transfer"),
    ),
    AcceptedValues(
        "src_payments", "payment_status", ("completed", "failed", "refunded")
    ),
)

SOURCE_RELATIONSHIP_CHECKS = (
    Relationship("src_orders", "customer_id", "src_customers"),
    Relationship("src_order_items", "order_id", "src_orders"),
    Relationship("src_order_items", "product_id", "src_products"),
    Relationship("src_payments", "order_id", "src_orders"),
)

# Optional version column hashed after the natural key to form each table's 32-bit key.
VERSION_COLUMNS = {
    "src_customers": "updated_at",
    "src_products": "updated_at",
    "src_orders": None,
    "src_order_items": None,
}


def audit_murmur_collisions(sources: Sources) -> DataFrame:
    """Return the 32-bit hash of each (natural key, version) pair; `sharing` counts a table's pairs with that hash."""

    def select_hash_inputs(table: str, version_column: str | None) -> DataFrame:
        version_text = (
            format_utc_timestamp(version_column)
            if version_column
            else F.lit(None).cast("string")
        )
        return sources[table].select(
            F.col(NATURAL_KEYS[table]).alias("natural_key"),
            version_text.alias("version"),
        )

    hash_inputs = {
        table: select_hash_inputs(table, column)
        for table, column in VERSION_COLUMNS.items()
    }
    distinct_inputs = union_tagged(hash_inputs, "table_name").distinct()
    hash_keys = distinct_inputs.select(
        "table_name",
        "natural_key",
        coalesce_or_empty("version").alias("version_text"),
        murmur_key("natural_key", "version").alias("hash_key"),
    )
    # The inputs are already deduplicated, so partitioning the window by hash does not cause skew.
    return hash_keys.withColumn(
        "sharing", F.count("*").over(Window.partitionBy("table_name", "hash_key"))
    )
