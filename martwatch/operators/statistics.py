"""Exact summary statistics for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwatch.operators.execution import reuse_shuffle

# Values in a histogram band are within about 0.1% of each other; all finite doubles span 1.5 million bands.
BANDS_PER_UNIT = 1024


def count_values(column: str, values_by_alias: Mapping[str, str]) -> list[Column]:
    """Build a conditional count per value. `values_by_alias` maps output column names to the values to count."""
    return [
        F.count_if(F.col(column) == value).alias(alias)
        for alias, value in values_by_alias.items()
    ]


def describe(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Compute the `count`, `min`, `max`, `mean` and exact `median` of each group's non-null values.

    Spark's built-in exact median collects a group's values in one task. Instead, this locates the two
    middle ranks with a fine-grained log-scale histogram and sorts only the distinct values in their
    bands. Groups with no non-null values are omitted. An empty `by` always returns one row.
    """
    value_counts = reuse_shuffle(
        df.filter(F.isnotnull(column))
        .groupBy(F.struct(*by).alias("group"), F.col(column).alias("value"))
        .agg(F.count("*").alias("copies"))
        .withColumn("band", F.floor(F.asinh("value") * BANDS_PER_UNIT))
    )
    group_window = Window.partitionBy("group")
    histogram = (
        value_counts.groupBy("group", "band")
        .agg(
            F.sum("copies").alias("size"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
            F.sum(F.col("value") * F.col("copies")).alias("sum"),
        )
        .withColumns(
            {
                "below": F.sum("size").over(group_window.orderBy("band"))
                - F.col("size"),
                "count": F.sum("size").over(group_window),
                "min": F.min("min").over(group_window),
                "max": F.max("max").over(group_window),
                "sum": F.sum("sum").over(group_window),
            }
        )
    )
    midpoint = F.col("count") / 2
    median_bands = histogram.filter(
        midpoint.between(F.col("below"), F.col("below") + F.col("size"))
    )
    cumulative_count = F.col("below") + F.sum("copies").over(
        Window.partitionBy("group", "band").orderBy("value")
    )
    median_values = (
        value_counts.join(median_bands, ["group", "band"])
        .withColumn("rank", cumulative_count)
        .filter(midpoint.between(F.col("rank") - F.col("copies"), F.col("rank")))
    )
    return median_values.groupBy(*(F.col("group")[key].alias(key) for key in by)).agg(
        F.coalesce(F.max("count"), F.lit(0)).alias("count"),
        F.max("min").alias("min"),
        F.max("max").alias("max"),
        F.max(F.col("sum") / F.col("count")).alias("mean"),
        F.avg("value").alias("median"),
    )
