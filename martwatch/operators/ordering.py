"""Ordered window functions for groups that may be too large for one task.

Large groups are range-partitioned into slices by sort order. A regular window runs within each slice,
and a second window over one summary row per slice carries state across slice boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from martwatch.operators.execution import materialize

MAX_GROUP_ROWS = 100_000
# Expected number of sampled rows for a group of MAX_GROUP_ROWS when estimating group sizes.
SAMPLED_GROUP_ROWS = 50
# Above this many large groups, skip the IN list and treat every group as large.
MAX_LISTED_GROUPS = 500
RANGE_COLUMN = "_range"


@dataclass(frozen=True)
class Ordering:
    """A total `order` of the rows within each group defined by the `by` columns.

    The `by` columns must be non-null; wrap nullable columns in a struct to group nulls together.
    `slices` names the slice ID column, which is non-decreasing in sort order, or null for all rows
    of a small group. `slices` is None if all groups are small.
    """

    by: Sequence[str]
    order: Sequence[Column | str]
    slices: str | None


def sample_for_sizing(df: DataFrame) -> DataFrame:
    """Sample rows for `large_group_predicate`. The sample only affects the plan; results use all rows."""
    return df.sample(min(1.0, SAMPLED_GROUP_ROWS / MAX_GROUP_ROWS), seed=0)


def large_group_predicate(sample_df: DataFrame, by: Sequence[str]) -> Column | None:
    """Return a predicate for groups over MAX_GROUP_ROWS, estimated from `sample_for_sizing`, or None if there are none."""
    group_hash = F.xxhash64(F.struct(*by))
    group_sizes = sample_df.groupBy(group_hash.alias("group")).count()
    large_groups = group_sizes.filter(
        F.col("count") > min(SAMPLED_GROUP_ROWS, MAX_GROUP_ROWS)
    ).take(MAX_LISTED_GROUPS + 1)
    if len(large_groups) > MAX_LISTED_GROUPS:
        return F.lit(True)
    return (
        group_hash.isin([row["group"] for row in large_groups])
        if large_groups
        else None
    )


def slice_all_groups(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> tuple[DataFrame, Ordering]:
    """Split all groups into slices using Spark's sample-based range partitioning.

    The ranges are balanced for any data distribution. Partition IDs are checkpointed in RANGE_COLUMN
    because resampling would produce different boundaries.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order).withColumn(
            RANGE_COLUMN, F.spark_partition_id()
        )
    )
    return partitioned_df, Ordering(by, order, RANGE_COLUMN)


def slice_by_ranges(
    large: DataFrame, small: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> tuple[DataFrame, Ordering]:
    """Range-partition the `large` groups and union them with the unsliced `small` groups."""
    partitioned_df, ordering = slice_all_groups(large, by, order)
    return partitioned_df.unionByName(small, allowMissingColumns=True), ordering


def slice_large_groups(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> tuple[DataFrame, Ordering]:
    """Detect and slice large groups, returning all rows and their `Ordering`."""
    is_large = large_group_predicate(sample_for_sizing(df), by)
    if is_large is None:
        return df, Ordering(by, order, None)
    return slice_by_ranges(df.filter(is_large), df.filter(~is_large), by, order)


def _before(by: Sequence[str], order: Sequence[Column | str]) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_row_number(
    df: DataFrame, ordering: Ordering, name: str = "position"
) -> DataFrame:
    """Add a 1-based row number within each group. Supports sort expressions such as `desc("x")`."""
    by = ordering.by
    order = ordering.order
    slice_column = ordering.slices
    if slice_column is None:
        return df.withColumn(
            name,
            F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("bigint"),
        )
    slice_keys = [*by, slice_column]
    offsets = (
        df.filter(F.isnotnull(slice_column))
        .groupBy(*slice_keys)
        .count()
        .select(
            *slice_keys,
            F.sum("count").over(_before(by, [slice_column])).alias("_offset"),
        )
        .dropna(subset="_offset")
    )
    row_number = F.coalesce("_offset", F.lit(0)) + F.row_number().over(
        Window.partitionBy(*slice_keys).orderBy(*order)
    )
    return df.join(offsets, slice_keys, "left").select(
        *df.columns, row_number.alias(name)
    )


def _with_neighbours(
    df: DataFrame,
    ordering: Ordering,
    values: Mapping[str, Column],
    sort_direction: Callable,
    boundary_agg: Callable,
) -> DataFrame:
    by = ordering.by
    order = [sort_direction(column) for column in ordering.order]
    slice_column = ordering.slices
    if slice_column is None:
        group_window = _before(by, order)
        return df.withColumns(
            {
                name: F.last(value, True).over(group_window)
                for name, value in values.items()
            }
        )
    slice_keys = [*by, slice_column]
    sort_key = F.struct(*ordering.order)
    cross_slice_window = _before(by, [sort_direction(slice_column)])
    slice_window = _before(slice_keys, order)
    boundary_values = (
        df.filter(F.isnotnull(slice_column))
        .groupBy(*slice_keys)
        .agg(
            *(
                boundary_agg(value, F.when(value.isNotNull(), sort_key)).alias(name)
                for name, value in values.items()
            )
        )
        .select(
            *slice_keys,
            *(
                F.last(name, True).over(cross_slice_window).alias(name)
                for name in values
            ),
        )
        .dropna("all", subset=list(values))
    )
    nearest_values = [
        F.coalesce(F.last(value, True).over(slice_window), name).alias(name)
        for name, value in values.items()
    ]
    return df.join(boundary_values, slice_keys, "left").select(
        *df.columns, *nearest_values
    )


def with_previous(
    df: DataFrame, ordering: Ordering, values: Mapping[str, Column]
) -> DataFrame:
    """Add a column for each expression in `values` with its previous non-null value in the group."""
    return _with_neighbours(df, ordering, values, F.asc, F.max_by)


def with_next(
    df: DataFrame, ordering: Ordering, values: Mapping[str, Column]
) -> DataFrame:
    """Add a column for each expression in `values` with its next non-null value in the group."""
    return _with_neighbours(df, ordering, values, F.desc, F.min_by)


def forward_fill(
    df: DataFrame, ordering: Ordering, columns: Sequence[str]
) -> DataFrame:
    """Fill nulls in `columns` with the previous non-null value in the group, if any."""
    if not columns:
        return df
    previous_columns = {f"_earlier_{column}": F.col(column) for column in columns}
    filled_columns = {
        column: F.coalesce(column, f"_earlier_{column}") for column in columns
    }
    return (
        with_previous(df, ordering, previous_columns)
        .withColumns(filled_columns)
        .drop(*previous_columns)
    )
