"""The five operational sources and their staging models."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwatch.sources.inputs import read_input

NATURAL_KEYS = {
    "src_customers": "customer_id",
    "src_products": "product_id",
    "src_orders": "order_id",
    "src_order_items": "order_item_id",
    "src_payments": "payment_id",
}

Sources = Mapping[str, DataFrame]


class SourceFolder(Sources):
    """Lazy mapping of source names to DataFrames with their declared schemas. Only accessed sources must exist."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder

    def __getitem__(self, name: str) -> DataFrame:
        return read_input(self._spark, self._folder, name)

    def __iter__(self) -> Iterator[str]:
        return iter(NATURAL_KEYS)

    def __len__(self) -> int:
        return len(NATURAL_KEYS)


def get_latest_extract(extracts: DataFrame) -> DataFrame:
    """Return the rows with the latest `extract_date`."""
    return extracts.filter(
        F.col("extract_date") == extracts.agg(F.max("extract_date")).scalar()
    )


def get_earlier_extracts(extracts: DataFrame) -> DataFrame:
    """Return the rows from before the latest `extract_date`."""
    return extracts.filter(
        F.col("extract_date") < extracts.agg(F.max("extract_date")).scalar()
    )


def stage_source(source: DataFrame) -> DataFrame:
    """Return the latest snapshot of a source with dated extracts, or any other source unchanged."""
    if "extract_date" not in source.columns:
        return source
    return get_latest_extract(source).drop("row_id", "extract_date")
