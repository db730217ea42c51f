"""As-of join to the nearest reading in time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwatch.operators.execution import materialize
from martwatch.operators.joins import lookup_join
from martwatch.operators.ordering import slice_large_groups, with_next, with_previous


def nearest_join(
    df: DataFrame,
    readings: DataFrame,
    by: Sequence[str],
    time: str,
    value: str,
    prefer: Sequence[str] = (),
) -> DataFrame:
    """Add the `value` of the reading nearest in `time` within each row's `by` group, or null if there is none.

    Ties in distance go to the earlier reading. Readings with the same timestamp are deduplicated
    by the greatest `prefer` columns. Only one row per group and timestamp is sorted, and each row
    is compared with at most its two neighbouring readings.
    """
    join_keys = [*by, time]
    reading = F.struct(
        *prefer, F.col(value).alias("_value"), F.unix_micros(time).alias("_at")
    )
    timeline = (
        readings.select(*join_keys, reading.alias("_reading"))
        .unionByName(df.select(*join_keys), allowMissingColumns=True)
        .dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(F.max("_reading").alias("_reading"))
    )
    timeline, ordering = slice_large_groups(materialize(timeline), by, [time])
    timeline = with_previous(timeline, ordering, {"_earlier": F.col("_reading")})
    timeline = with_next(timeline, ordering, {"_later": F.col("_reading")})
    time_micros = F.unix_micros(time)
    later_if_nearer = F.when(
        F.col("_later._at") - time_micros < time_micros - F.col("_earlier._at"),
        F.col("_later"),
    )
    nearest = F.coalesce("_reading", later_if_nearer, "_earlier", "_later")
    matches = timeline.select(*join_keys, nearest["_value"].alias(value))
    return lookup_join(df, matches, join_keys).select(*df.columns, value)
