"""Type 2 slowly changing dimensions (SCD2).

Each load produces a delta: the affected dimension rows with their updated values and a
`change_kind`. An "expired" row was current and now has an end date, a "changed" row supersedes
an earlier version, and a "new" row is the first version of its key.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwatch.operators.execution import materialize
from martwatch.operators.joins import lookup_join
from martwatch.operators.ordering import slice_large_groups, with_next, with_previous
from martwatch.operators.rows import latest_rows


@dataclass(frozen=True)
class DimensionSpec:
    """Configuration for building SCD2 versions from source rows.

    The dimension stores the `attributes` and `audit` columns. A change in a `tracked` column creates
    a new version, as does a later `clock` value in a snapshot. Source rows are dated by `date` and
    ordered by the unique `sequence` number. A version's `surrogate` key is derived from its source
    row's sequence number, so keys can't collide and don't depend on how loads are batched.
    """

    key: str
    surrogate: str
    attributes: tuple[str, ...]
    tracked: tuple[str, ...]
    clock: str | None = None
    audit: tuple[str, ...] = ("created_at", "updated_at")
    date: str = "extract_date"
    sequence: str = "row_id"

    @property
    def columns(self) -> list[str]:
        """The dimension's column names, in schema order."""
        return [
            self.surrogate,
            self.key,
            *self.attributes,
            "effective_date",
            "end_date",
            "is_current",
            *self.audit,
        ]


def current_rows(dimension: DataFrame) -> DataFrame:
    """Return the current version of each key. On a stored dimension, this reads a single partition."""
    return dimension.filter("is_current = 'Y'")


def _as_delta(versions: DataFrame, columns: list[str]) -> DataFrame:
    """Convert versions with `end_date`, `_stored` and `_first` columns to a delta, dropping unchanged rows."""
    status_columns = {
        "change_kind": F.expr(
            "CASE WHEN _stored THEN 'expired' WHEN _first THEN 'new' ELSE 'changed' END"
        ),
        "is_current": F.expr("if(end_date IS NULL, 'Y', 'N')"),
    }
    return (
        versions.filter("NOT _stored OR end_date IS NOT NULL")
        .withColumns(status_columns)
        .select("change_kind", *columns)
    )


def _build_candidate_versions(
    source_df: DataFrame, spec: DimensionSpec, current_df: DataFrame | None = None
) -> DataFrame:
    """Convert source rows to candidate versions and union them with any stored current versions."""
    surrogate_key = F.col(spec.sequence).bitwiseAND((1 << 63) - 1)
    candidates = source_df.withColumns(
        {
            spec.surrogate: surrogate_key,
            "effective_date": F.col(spec.date),
            "_stored": F.lit(False),
        }
    )
    if current_df is None:
        return candidates
    return candidates.unionByName(
        current_df.withColumn("_stored", F.lit(True)), allowMissingColumns=True
    )


def build_initial_versions(snapshot: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Build the initial dimension from a single snapshot, with one current version per key."""
    deduplicated_df = latest_rows(snapshot, [spec.key], [spec.sequence])
    versions = _build_candidate_versions(deduplicated_df, spec)
    return versions.withColumns(
        {"end_date": F.lit(None).cast("date"), "is_current": F.lit("Y")}
    ).select(spec.columns)


def compute_snapshot_delta(
    snapshots: DataFrame, spec: DimensionSpec, current_df: DataFrame | None = None
) -> DataFrame:
    """Compute the delta from applying full snapshots, in date order, to the older versions in `current_df`.

    Each snapshot is deduplicated to the latest row per key, and missing keys are left unchanged.
    Comparisons with null don't count as changes, so each row must be compared with the active version
    rather than the previous row. This requires a fold over each key's rows (at most one per date).
    """

    def is_new_version(row: Column, active_version: Column) -> Column:
        change_conditions = [
            row[column] != active_version[column] for column in spec.tracked
        ]
        if spec.clock:
            change_conditions.append(row[spec.clock] > active_version[spec.clock])
        return reduce(operator.or_, change_conditions, active_version.isNull())

    def append_if_changed(acc: Column, row: Column) -> Column:
        active_version = F.try_element_at(acc, F.lit(-1))
        return F.when(
            is_new_version(row, active_version), F.concat(acc, F.array(row))
        ).otherwise(acc)

    deduplicated_df = latest_rows(snapshots, [spec.key, spec.date], [spec.sequence])
    version_struct = F.struct(
        "effective_date", "_stored", spec.surrogate, *spec.attributes, *spec.audit
    )
    versions = (
        _build_candidate_versions(deduplicated_df, spec, current_df)
        .groupBy(spec.key)
        .agg(F.sort_array(F.collect_list(version_struct)).alias("rows"))
        .select(
            spec.key,
            F.aggregate("rows", F.slice("rows", 1, 0), append_if_changed).alias(
                "opened"
            ),
        )
        .select(
            spec.key,
            F.col("opened.effective_date").alias("_dates"),
            F.posexplode("opened"),
        )
        .select(
            spec.key,
            "col.*",
            F.expr("get(_dates, pos + 1) AS end_date"),
            F.expr("pos = 0 AS _first"),
        )
    )
    return _as_delta(versions, spec.columns)


def compute_cdc_delta(
    changes: DataFrame, spec: DimensionSpec, current_df: DataFrame | None = None
) -> DataFrame:
    """Compute the delta from applying CDC records to `current_df`, retaining each version's `sequence`.

    Every record is processed, so a key may have any number of them, and comparisons are null-safe.
    Records no newer than their key's current version have already been applied and are skipped,
    which makes the load idempotent.
    """
    if current_df is not None:
        high_watermarks = current_df.select(
            spec.key, F.struct("effective_date", spec.sequence).alias("_applied")
        )
        sort_key = F.struct(F.col(spec.date).alias("effective_date"), spec.sequence)
        new_changes = lookup_join(changes, high_watermarks, [spec.key]).filter(
            F.isnull("_applied") | (sort_key > F.col("_applied"))
        )
        changes = materialize(new_changes.drop("_applied"))
    candidates = _build_candidate_versions(changes, spec, current_df)
    candidates, ordering = slice_large_groups(
        candidates.drop("end_date"), [spec.key], ["effective_date", spec.sequence]
    )
    tracked_values = F.struct(*spec.tracked)
    version_starts = (
        with_previous(candidates, ordering, {"_before": tracked_values})
        .filter(~tracked_values.eqNullSafe(F.col("_before")))
        .withColumn("_first", F.isnull("_before"))
    )
    versions = with_next(
        version_starts, ordering, {"end_date": F.col("effective_date")}
    )
    return _as_delta(versions, [spec.sequence, *spec.columns])


def settle_versions(rows: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Merge successive deltas into a dimension, keeping all expired versions and each key's latest current one."""
    order = [
        column for column in ("effective_date", spec.sequence) if column in rows.columns
    ]
    return rows.filter("is_current = 'N'").unionByName(
        latest_rows(current_rows(rows), [spec.key], order)
    )


def number_versions(dimension: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Add `position` (newest first) and a `versions` count per key. A key has at most one version per snapshot date."""
    key_window = Window.partitionBy(spec.key)
    return dimension.withColumns(
        {
            "position": F.row_number().over(
                key_window.orderBy(F.desc("effective_date"), F.desc(spec.surrogate))
            ),
            "versions": F.count("*").over(key_window).cast("int"),
        }
    )
