"""Skew-resistant equi-joins and key lookups with predicate pushdown.

Hot keys are salted with the row's input partition ID. Unlike a random salt, it is stable across
task retries, and unlike a row hash, it also spreads out duplicate rows.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwatch.operators.execution import get_shuffle_partitions

# Salt keys with at least this fraction of the rows; adaptive query execution (AQE) handles milder skew.
HOT_KEY_MIN_FRACTION = 0.01
HOT_KEY_SALTS = 256
# Maximum number of values per key column to push down to a scan as an IN list.
MAX_LISTED_KEYS = 5_000

# The `xxhash64` hashes of the keys to salt.
HotKeys = Sequence[int]


def _add_salt(df: DataFrame, num_salts: Column, name: str) -> DataFrame:
    return df.withColumn(name, F.spark_partition_id() % num_salts)


def _replicate_per_salt(df: DataFrame, num_salts: Column, name: str) -> DataFrame:
    return df.withColumn(name, F.explode(F.sequence(F.lit(0), num_salts - 1)))


def _is_in(expression: str, values: Sequence[int | str | date]) -> Column:
    """Build a SQL IN predicate, avoiding the JVM call that `isin` makes for every value."""

    def to_sql_literal(value: int | str | date) -> str:
        if isinstance(value, str):
            return f"string(X'{value.encode().hex()}')"
        return f"DATE'{value}'" if isinstance(value, date) else f"{value:d}L"

    return (
        F.expr(f"{expression} IN ({', '.join(map(to_sql_literal, values))})")
        if values
        else F.lit(False)
    )


def find_hot_keys(df: DataFrame, *keys: Sequence[str]) -> list[HotKeys]:
    """Return up to 1 / HOT_KEY_MIN_FRACTION hot value hashes per key, using a single-pass frequent-items sketch."""
    hashes = df.select(
        *(F.xxhash64(*key).alias(f"key_{index}") for index, key in enumerate(keys))
    )
    return list(hashes.freqItems(hashes.columns, HOT_KEY_MIN_FRACTION).first())


def _salt_count(df: DataFrame, on: Sequence[str], hot: HotKeys | None) -> Column:
    """Return an expression for the number of salt buckets each join key needs."""
    key_hash = f"xxhash64({', '.join(f'`{column}`' for column in on)})"
    is_hot = _is_in(key_hash, find_hot_keys(df, on)[0] if hot is None else hot)
    return F.when(is_hot, min(HOT_KEY_SALTS, 2 * get_shuffle_partitions(df))).otherwise(
        1
    )


def adaptive_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table of any size, scanning each side once and relying on AQE to handle skew.

    AQE splits a skewed partition only if no operator before or after the join shares its partitioning.
    A dummy join key that is always 0 guarantees this. `how` must be a join type that never returns
    unmatched rows of `lookup_df`: inner, left, left_semi or left_anti.
    """
    dummy_key = F.hash(on[0]).bitwiseAND(0)
    return (
        df.withColumn("_zero", dummy_key)
        .join(lookup_df.withColumn("_zero", dummy_key), [*on, "_zero"], how)
        .drop("_zero")
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run a salted join to a lookup table of any size, replicating only its rows for the hot keys of `df`.

    Unless `hot` is provided, detecting hot keys takes an extra pass over the key columns. Null can be
    a hot key even though it never matches. `how` has the same restrictions as in `adaptive_join`.
    """
    num_salts = _salt_count(df, on, hot)
    return (
        _add_salt(df, num_salts, "_salt")
        .join(_replicate_per_salt(lookup_df, num_salts, "_salt"), [*on, "_salt"], how)
        .drop("_salt")
    )


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_hot_keys: HotKeys | None = None,
    right_hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Run a salted left join that handles hot keys on either or both sides."""
    right = right.filter(F.isnotnull(key)).withColumn("_matched", F.lit(True))
    left_salts = _salt_count(left, [key], left_hot_keys)
    right_salts = _salt_count(right, [key], right_hot_keys)
    joined_df = _replicate_per_salt(
        _add_salt(left, left_salts, "_left"), right_salts, "_right"
    ).join(
        _replicate_per_salt(
            _add_salt(right, right_salts, "_right"), left_salts, "_left"
        ),
        [key, "_left", "_right"],
        "left",
    )
    # A key that is hot on the right always has a match, so its unmatched replicas are salting artifacts.
    keep_unmatched = (right_salts == 1) | (F.isnull(key) & (F.col("_right") == 0))
    return joined_df.filter(F.isnotnull("_matched") | keep_unmatched).drop(
        "_left", "_right", "_matched"
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join `df` to `keys_df`, whose columns must be integers, strings or dates.

    Low-cardinality key columns are also pushed down as filters, so the scan can skip partitions,
    files and pages with no matching values.
    """
    candidates = df
    for column in keys_df.columns:
        values = keys_df.select(column).dropna().distinct().take(MAX_LISTED_KEYS + 1)
        if len(values) <= MAX_LISTED_KEYS:
            candidates = candidates.filter(
                _is_in(f"`{column}`", [value for (value,) in values])
            )
    return adaptive_join(
        candidates, keys_df.distinct(), keys_df.columns, "left_semi"
    ).select(df.columns)


def with_group_size(df: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    """Add each group's row count as a column, without shuffling an entire group into one task."""
    group_sizes = df.groupBy(*by).agg(F.count("*").alias(name))
    return adaptive_join(df, group_sizes, by).select(*df.columns, name)
