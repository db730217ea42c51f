"""Single-pass key profiling for hot key detection and surrogate keys that stay unique at any scale."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwatch.functions.keys import KEY_BITS, hash_key
from martwatch.operators.execution import materialize
from martwatch.operators.joins import HotKeys, adaptive_join

# Each row holds two numbers, so a broadcast of this size takes tens of megabytes.
MAX_BROADCAST_COLLISIONS = 1_000_000
# Row count at which a key is hot, estimated from a sample where it corresponds to HOT_KEY_SAMPLE_ROWS.
HOT_ROWS = 50_000
HOT_KEY_SAMPLE_ROWS = 50
MAX_HOT_KEYS = 300

_ALL_ROWS, _SURROGATE = "*", "#"


class KeyProfile:
    """Profile of a table's `row_count`, `hot` values per key column and natural key hash collisions.

    All three are computed in a single shuffle of numeric values. Collisions are expected among
    billions of keys and are detected with a second, independent hash.
    """

    def __init__(
        self, df: DataFrame, natural_key: str, *other_keys: str, bits: int = KEY_BITS
    ) -> None:
        self.rows = df
        self._first = hash_key(natural_key, bits=bits)
        self._second = hash_key(F.lit("second"), natural_key)

        def build_entry(subject: str, value: Column) -> Column:
            return F.struct(
                F.lit(subject).alias("subject"), value.cast("bigint").alias("value")
            )

        base_entries = [
            build_entry(_ALL_ROWS, F.lit(0)),
            build_entry(_SURROGATE, self._first),
        ]
        sampled_entries = [
            build_entry(column, F.xxhash64(column))
            for column in (natural_key, *other_keys)
        ]
        entries = F.when(
            F.rand(0) < HOT_KEY_SAMPLE_ROWS / HOT_ROWS,
            F.array(*base_entries, *sampled_entries),
        ).otherwise(F.array(*base_entries))
        is_total_or_hot = (F.col("subject") == _ALL_ROWS) | (
            F.col("rows") >= min(HOT_KEY_SAMPLE_ROWS, HOT_ROWS)
        )
        is_surrogate = F.col("subject") == _SURROGATE
        key_stats = materialize(
            df.select(entries.alias("facts"), self._second.alias("second"))
            .select(F.inline("facts"), "second")
            .groupBy("subject", "value")
            .agg(
                F.count("*").alias("rows"),
                F.min("second").alias("_owner"),
                F.max("second").alias("last"),
            )
            .filter(
                F.when(is_surrogate, F.col("_owner") != F.col("last")).otherwise(
                    is_total_or_hot
                )
            )
        )
        self._collisions = key_stats.filter(is_surrogate).select("value", "_owner")
        self.row_count = 0
        self.hot: dict[str, HotKeys] = defaultdict(list)
        for stat in (
            key_stats.filter(~is_surrogate)
            .orderBy(F.desc("rows"), "subject")
            .take(MAX_HOT_KEYS + 1)
        ):
            if stat.subject == _ALL_ROWS:
                self.row_count = stat.rows
            else:
                self.hot[stat.subject].append(stat.value)

    def with_surrogate_key(self, name: str) -> DataFrame:
        """Add a deterministic, non-negative surrogate key that maps one-to-one to the natural key.

        The surrogate is a hash of the natural key. On a collision, all but one of the keys fall back
        to their secondary hash, offset into a range that primary hashes never use.
        """
        keyed_df = self.rows.withColumn(name, self._first)
        collisions = self._collisions.withColumnRenamed("value", name)
        collision_count = collisions.count()
        if not collision_count:
            return keyed_df
        if collision_count <= MAX_BROADCAST_COLLISIONS:
            collisions = F.broadcast(collisions)
        joined_df = adaptive_join(keyed_df, collisions, [name])
        surrogate_key = F.when(
            self._second != F.col("_owner"), self._second + (1 << KEY_BITS)
        ).otherwise(F.col(name))
        return joined_df.select(*self.rows.columns, surrogate_key.alias(name))
