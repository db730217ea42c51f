"""Streaming jobs that incrementally update warehouse tables from change records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwatch.operators.history import DimensionSpec
from martwatch.operators.joins import adaptive_join, filter_by_keys
from martwatch.plans.warehouse.dimensions import CUSTOMERS, DimensionTable
from martwatch.plans.warehouse.facts import get_current_keys
from martwatch.sources.table import KeyedTable, Table
from martwatch.streaming.job import StreamJob

# Deduplication keeps the row of each order that sorts highest on these columns. Nulls sort lowest.
ORDER_PRECEDENCE = (
    "updated_at",
    "order_status",
    "total_amount",
    "order_date",
    "customer_id",
)


class DimensionUpdater(StreamJob):
    """Applies change records to an SCD Type 2 dimension. Records must arrive in order for each key."""

    def __init__(self, spark: SparkSession, folder: str, spec: DimensionSpec) -> None:
        self._dimension = DimensionTable(spark, f"{folder}/dimension", spec)
        super().__init__(folder, self._dimension.table)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._dimension.apply_changes(batch, batch_id=batch_id)


def build_order_changes(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Union orders and items into one stream for `LiveOrderFacts`. Each row holds an `order` or counts one item."""
    order_changes = orders.select(
        "order_id",
        F.struct(*ORDER_PRECEDENCE).alias("order"),
        F.expr("0L AS total_items"),
    )
    item_changes = items.filter(F.isnotnull("order_id")).selectExpr(
        "order_id", "1L AS total_items"
    )
    return order_changes.unionByName(item_changes, allowMissingColumns=True)


def _merge_orders(rows: DataFrame) -> DataFrame:
    return rows.groupBy("order_id").agg(
        F.max("order").alias("order"), F.sum("total_items").alias("total_items")
    )


class LiveOrderFacts(StreamJob):
    """Maintains one fact row per order. Items that precede their order are counted in a hidden placeholder row."""

    def __init__(self, spark: SparkSession, folder: str, customers: DataFrame) -> None:
        super().__init__(
            folder, KeyedTable(spark, f"{folder}/fact_orders", _merge_orders)
        )
        key_table = Table(spark, f"{folder}/customer_keys", sort_by=["customer_id"])
        self._customers = key_table.replace(get_current_keys(customers, CUSTOMERS))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        merged = _merge_orders(batch).withColumn(
            "customer_id", F.col("order.customer_id")
        )
        customer_ids = batch.filter(F.isnotnull("order")).select("order.customer_id")
        enriched = adaptive_join(
            merged, filter_by_keys(self._customers, customer_ids), ["customer_id"]
        )
        order = F.col("order")
        for column in ("customer_sk", "customer_effective_date"):
            order = order.withField(column, F.col(column))
        self.table.upsert(
            enriched.select("order_id", order.alias("order"), "total_items"),
            batch_id=batch_id,
        )

    def read(self) -> DataFrame:
        orders = (
            self.table.read()
            .filter(F.isnotnull("order"))
            .select("order_id", "order.*", "total_items")
        )
        customer_columns = ["customer_id", "customer_sk", "customer_effective_date"]
        order_columns = ["order_date", "order_status", "total_amount", "updated_at"]
        return orders.select(
            "order_id", *customer_columns, *order_columns, "total_items"
        )
