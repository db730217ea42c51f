"""Aggregation of raw metric samples into five-minute time series."""

import re
from collections.abc import Collection
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwatch.functions.text import first_non_empty, is_selected
from martwatch.functions.times import ALL_TIME, TimeWindow, period_start
from martwatch.operators.execution import reuse_shuffle

BUCKET_DURATION = timedelta(minutes=5)
BUCKET_KEY = ("job_name", "job_run_id", "metric_name", "bucket_start")

# Session ID that the service uses for job-level rollup metrics.
ROLLUP_RUN_ID = "ALL"


@dataclass(frozen=True)
class SessionNaming:
    """Naming convention for build sessions: `<prefix>_<entity>_<ddmmyyyy>`, or an ID starting with `legacy_prefix`."""

    prefix: str = "wh_build"
    legacy_prefix: str = "legacy-session__"

    def is_session(self, session_id: Column) -> Column:
        """Check whether the ID belongs to a build session."""
        return session_id.startswith(self.prefix) | session_id.startswith(
            self.legacy_prefix
        )

    def entity(self, session_id: Column, job_name: Column) -> Column:
        """Extract the entity from a session ID, falling back to the job name for unrecognized IDs."""
        parsed_entity = F.regexp_extract(
            session_id, rf"(?s)^{re.escape(self.prefix)}_(.*?)(?:_[0-9]{{8}})?\z", 1
        )
        return (
            F.when(
                session_id.startswith(f"{self.prefix}_"),
                F.coalesce(first_non_empty(parsed_entity), session_id),
            )
            .when(
                session_id.startswith(self.legacy_prefix),
                self.legacy_prefix.rstrip("_"),
            )
            .otherwise(job_name)
        )


DEFAULT_NAMING = SessionNaming()


def get_gauge_samples(samples: DataFrame) -> DataFrame:
    """Filter to gauge samples with a session ID and a finite value, and add `bucket_start`."""
    valid_samples = samples.filter(
        "metric_type = 'gauge' AND job_run_id IS NOT NULL AND abs(value) < double('infinity')"
    )
    return valid_samples.withColumn(
        "bucket_start", period_start("sampled_at", BUCKET_DURATION)
    )


def build_session_series(
    samples: DataFrame,
    naming: SessionNaming = DEFAULT_NAMING,
    entities: Collection[str] = (),
    window: TimeWindow = ALL_TIME,
) -> DataFrame:
    """Compute five-minute averages of each metric for build sessions and their job-level rollups.

    A rollup inherits the entity of its job's lowest session ID. `run_id_type` distinguishes rollups from sessions.
    The samples are scanned once. An empty `entities` selects all entities.
    """
    run_id = F.col("job_run_id")
    job_name = F.col("job_name")
    is_rollup = run_id == ROLLUP_RUN_ID
    gauges = get_gauge_samples(
        samples.filter(
            window.contains("sampled_at") & (naming.is_session(run_id) | is_rollup)
        )
    )
    # Only the ID of an unselected session is needed, so null out metric and bucket to aggregate it into one row.
    is_included = is_rollup | is_selected(naming.entity(run_id, job_name), entities)
    gauges = gauges.withColumns(
        {
            name: F.when(is_included, F.col(name))
            for name in ("metric_name", "bucket_start")
        }
    )
    buckets = reuse_shuffle(
        gauges.groupBy(*BUCKET_KEY).agg(F.avg("value").alias("value"))
    )
    first_sessions = (
        buckets.filter(~is_rollup)
        .groupBy(job_name)
        .agg(F.min(run_id).alias("session_id"))
    )
    # Join only the pre-aggregated rollups so that a high-volume job doesn't cause skew.
    rollups = buckets.filter(is_rollup).join(first_sessions, "job_name")
    combined = (
        buckets.filter(~is_rollup).withColumn("session_id", run_id).unionByName(rollups)
    )
    entity = naming.entity(F.col("session_id"), job_name).alias("entity")
    run_id_type = (
        F.when(is_rollup, ROLLUP_RUN_ID).otherwise("session").alias("run_id_type")
    )
    return combined.select(*BUCKET_KEY, entity, run_id_type, "value").filter(
        is_selected("entity", entities)
    )


def merge_buckets(buckets: DataFrame) -> DataFrame:
    """Merge partial aggregates from `compute_bucket_statistics`, computed over disjoint samples, by bucket key."""
    return buckets.groupBy(*BUCKET_KEY).agg(
        (F.sum("total") / F.sum("sample_count")).alias("average"),
        F.max("maximum").alias("maximum"),
        F.min("minimum").alias("minimum"),
        F.sum("total").alias("total"),
        F.sum("sample_count").alias("sample_count"),
    )


def compute_bucket_statistics(samples: DataFrame) -> DataFrame:
    """Compute average, max, min, sum and count per gauge and five-minute bucket, regardless of session naming."""
    return merge_buckets(
        get_gauge_samples(samples).selectExpr(
            *BUCKET_KEY,
            "value AS maximum",
            "value AS minimum",
            "value AS total",
            "1L AS sample_count",
        )
    )
