"""Helpers for top-N selection, deduplication, unions and row counts."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in `position`.

    For limits up to 1,000, Spark applies the limit within each input partition before the shuffle
    (a partial WindowGroupLimit), so a skewed group shuffles only a few rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("position", row_number).filter(F.col("position") <= limit)


def latest_rows(rows: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate to one row per group, keeping the highest `order` values. Nulls rank lowest."""
    return top_n_per_group(rows, by, [F.desc(column) for column in order], 1).drop(
        "position"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_tagged(dfs: Mapping[str, DataFrame], tag_column: str) -> DataFrame:
    """Union named DataFrames, prepending a `tag_column` with each row's source name."""
    return union_all(
        df.select(F.lit(name).alias(tag_column), "*") for name, df in dfs.items()
    )


def count_rows(dfs: Mapping[str, DataFrame], tag_column: str) -> DataFrame:
    """Return the name (in `tag_column`) and `row_count` of each DataFrame, including empty ones."""
    return union_tagged(
        {name: df.selectExpr("count(*) AS row_count") for name, df in dfs.items()},
        tag_column,
    )


def count_row_changes(
    before_df: DataFrame, after_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Summarize a multiset diff in one row: `rows_before`, `rows_after`, `rows_added` and `rows_removed`."""
    tagged_df = union_tagged(
        {"before": before_df.select(*columns), "after": after_df.select(*columns)},
        "_side",
    )
    before_count, after_count = (
        F.count_if(F.col("_side") == side).alias(side) for side in ("before", "after")
    )
    metrics = {
        "before": "before",
        "after": "after",
        "added": "after - before",
        "removed": "before - after",
    }
    sum_exprs = (
        f"coalesce(sum(greatest({expr}, 0)), 0) AS rows_{name}"
        for name, expr in metrics.items()
    )
    return (
        tagged_df.groupBy(*columns)
        .agg(before_count, after_count)
        .selectExpr(*sum_exprs)
    )
