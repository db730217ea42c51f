"""Resource monitoring over a time window."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwatch.functions.text import is_selected
from martwatch.functions.times import TimeWindow
from martwatch.operators.execution import materialize, run_concurrently
from martwatch.plans.metrics import cost, sizing, summaries
from martwatch.plans.metrics.dictionary import enrich_metrics
from martwatch.plans.metrics.series import (
    DEFAULT_NAMING,
    SessionNaming,
    build_session_series,
)
from martwatch.sources.text_files import write_csv_tables


@dataclass(frozen=True)
class MetricMonitor:
    """Monitoring views for the selected `entities`, built from all entities' `series` and the worker `settings`."""

    series: DataFrame
    settings: DataFrame
    entities: Collection[str] = ()

    def selected(self) -> DataFrame:
        """Filter the series to the selected entities. An empty selection includes all entities."""
        return self.series.filter(is_selected("entity", self.entities))

    def report(self) -> DataFrame:
        """Return one row per entity with its data time range, health indicators, cost and sizing findings."""
        series = self.selected()
        time_ranges = series.groupBy("entity").agg(
            F.min("bucket_start").alias("data_from"),
            F.max("bucket_start").alias("data_to"),
        )
        finding_columns = (
            F.expr(f"max(if(area = '{area}', finding, NULL)) AS {area}_finding")
            for area in sizing.FINDING_RULES
        )
        return (
            time_ranges.join(summaries.compute_health_indicators(series), "entity")
            .withColumn(
                "billed_type", self.settings.select(F.first("billed_type")).scalar()
            )
            .join(
                cost.compute_cost_by_entity(series, self.settings).drop("billed_type"),
                "entity",
                "left",
            )
            .join(
                sizing.compute_sizing_findings(series)
                .groupBy("entity")
                .agg(*finding_columns),
                "entity",
                "left",
            )
        )

    def export(self, output_dir: str) -> "MetricMonitor":
        """Materialize the inputs once, write the detailed views as CSV, and return a monitor over those inputs.

        The comparison covers all entities, regardless of the selection.
        """
        tasks = [partial(materialize, df) for df in (self.series, self.settings)]
        snapshot = MetricMonitor(
            *run_concurrently(self.series.sparkSession, tasks), self.entities
        )
        write_csv_tables(
            output_dir,
            series=enrich_metrics(snapshot.selected()),
            summaries=summaries.summarize_by_entity(snapshot.selected()),
            executor_demand=sizing.compare_active_and_needed_executors(
                snapshot.selected()
            ),
            comparison=summaries.compare_entities(snapshot.series),
        )
        return snapshot


def monitor_metrics(
    samples: DataFrame,
    lines: DataFrame,
    window: TimeWindow,
    naming: SessionNaming = DEFAULT_NAMING,
    entities: Collection[str] = (),
) -> MetricMonitor:
    """Build a monitor from the metric samples and container start events in the time window."""
    settings = cost.get_latest_settings(lines.filter(window.contains("logged_at")))
    return MetricMonitor(
        build_session_series(samples, naming, window=window), settings, entities
    )
