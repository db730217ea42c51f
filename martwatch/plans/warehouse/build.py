"""Build the star schema, or a selection of its models, in a target directory."""

import logging
import re
import time
import uuid
from collections.abc import Collection, Mapping
from functools import cache, partial
from graphlib import TopologicalSorter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martwatch.operators.execution import run_concurrently
from martwatch.operators.quality import run_checks
from martwatch.operators.rows import count_row_changes, union_tagged
from martwatch.plans.warehouse import facts
from martwatch.plans.warehouse.checks import MART_CHECKS
from martwatch.plans.warehouse.dimensions import CUSTOMERS, PRODUCTS, DimensionTable
from martwatch.plans.warehouse.staging import Sources, stage_source
from martwatch.sources.table import Table

log = logging.getLogger(__name__)

# Model DAG: maps each model to its direct upstream dependencies.
PARENTS = {
    "stg_customers": (),
    "stg_products": (),
    "stg_orders": (),
    "stg_order_items": (),
    "stg_payments": (),
    "dim_customers": ("stg_customers",),
    "dim_products": ("stg_products",),
    "fact_orders": ("stg_orders", "stg_order_items", "dim_customers"),
    "fact_order_items": ("stg_order_items", "fact_orders", "dim_products"),
}
CHILDREN = {
    name: tuple(child for child in PARENTS if name in PARENTS[child])
    for name in PARENTS
}
LAYERS = {
    name: {"stg": "staging", "dim": "dimension", "fact": "fact"}[name.partition("_")[0]]
    for name in PARENTS
}
MARTS = [name for name, layer in LAYERS.items() if layer != "staging"]

LOGGED_SETTINGS = (
    "spark.app.id",
    "spark.master",
    "spark.executor.instances",
    "spark.sql.shuffle.partitions",
)

MODEL_RUN_SCHEMA = "build_id string, model string, layer string, status string, seconds double, row_count bigint, error string"


def select_models(selectors: Collection[str]) -> list[str]:
    """Return the models matching any selector: `name`, `+name` (with upstream) or `name+` (with downstream).

    `*` is a wildcard. Raises ValueError if a selector matches no model.
    """

    def transitive_closure(
        names: set[str], graph: Mapping[str, Collection[str]]
    ) -> set[str]:
        return names.union(
            *(transitive_closure(set(graph[name]), graph) for name in names)
        )

    selected = set()
    for selector in selectors:
        pattern = ".*".join(
            map(re.escape, selector.removeprefix("+").removesuffix("+").split("*"))
        )
        if not (matched := {name for name in PARENTS if re.fullmatch(pattern, name)}):
            raise ValueError(
                f"{selector} matches none of the models {', '.join(PARENTS)}"
            )
        selected |= (
            transitive_closure(matched, PARENTS)
            if selector.startswith("+")
            else matched
        )
        selected |= (
            transitive_closure(matched, CHILDREN) if selector.endswith("+") else matched
        )
    return [name for name in PARENTS if name in selected]


class ModelRun(NamedTuple):
    """Run result for one model. The status stays `skipped` if the build fails before the model runs."""

    status: str = "skipped"
    seconds: float = 0.0
    row_count: int | None = None
    error: str = ""


class WarehouseBuild:
    """A single build of the selected models in `target`, reading only the `sources` they require.

    Staging models are views. The target directory stores both dimensions, both fact tables, the latest
    `test_report`, and `model_runs`, which logs each model's result for every build. Unselected models
    are read from their existing tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        sources: Sources,
        target: str,
        selectors: Collection[str] = (),
    ) -> None:
        self.spark = spark
        self.sources = sources
        self.target = target
        self.selected = select_models(selectors or ["*"])
        self.build_id = str(uuid.uuid4())
        self._runs = dict.fromkeys(self.selected, ModelRun())
        self._orders = cache(lambda: facts.profile_orders(sources["src_orders"]))
        self._items = cache(lambda: facts.profile_items(sources["src_order_items"]))

    def build(self, run_tests: bool = True) -> DataFrame:
        """Build and register the models in dependency order, run their data tests, and return the run results.

        If a model fails, the run results are written before its exception propagates.
        """
        settings = {name: self.spark.conf.get(name, None) for name in LOGGED_SETTINGS}
        log.info(
            "build %s of %s in %s with %s",
            self.build_id,
            self.selected,
            self.target,
            settings,
        )
        sorter = TopologicalSorter(PARENTS)
        sorter.prepare()
        try:
            while ready := sorter.get_ready():
                run_concurrently(
                    self.spark,
                    [
                        partial(self._run, name)
                        for name in ready
                        if name in self.selected
                    ],
                )
                sorter.done(*ready)
        finally:
            run_results = self._outcomes()
            self.table("model_runs").append(run_results.coalesce(1))
        if run_tests:
            self._test()
        return run_results

    def update(self) -> DataFrame:
        """Run `build` and return row change counts for each dimension and fact table, ignoring surrogate keys."""
        previous_marts = self._stored_marts()
        self.build()

        def summarize_changes(name: str, df: DataFrame) -> DataFrame:
            # Tables that were not rebuilt only need a row count.
            compare_columns = [
                column
                for column in df.columns
                if name in self.selected and not column.endswith("_sk")
            ]
            change_counts = count_row_changes(
                previous_marts.get(name, df.limit(0)), df, compare_columns
            )
            return change_counts.select(
                F.lit(name in self.selected).alias("selected"), "*"
            )

        marts = self._stored_marts()
        return union_tagged(
            {
                name: summarize_changes(name, marts.get(name, self.spark.range(0)))
                for name in MARTS
            },
            "model",
        )

    def table(self, name: str) -> Table:
        """Return the warehouse table with the given name."""
        return (
            self.dimension(name).table
            if name.startswith("dim_")
            else Table(self.spark, f"{self.target}/{name}")
        )

    def dimension(self, name: str) -> DimensionTable:
        """Return the dimension table with the given name."""
        spec = {"dim_customers": CUSTOMERS, "dim_products": PRODUCTS}[name]
        return DimensionTable(self.spark, f"{self.target}/{name}", spec)

    def _stored_marts(self) -> dict[str, DataFrame]:
        return {
            name: table.read() for name in MARTS if (table := self.table(name)).exists()
        }

    def _source_of(self, name: str) -> DataFrame:
        return self.sources[f"src_{name.partition('_')[2]}"]

    def _staging(self, name: str) -> tuple[DataFrame, int]:
        df = stage_source(self._source_of(name))
        # The fact tables need key profiles of these two sources anyway, so reuse their row counts.
        get_profile = {"stg_orders": self._orders, "stg_order_items": self._items}.get(
            name
        )
        return df, get_profile().row_count if get_profile else df.count()

    def _dimension(self, name: str) -> tuple[DataFrame, int]:
        df = self.dimension(name).load_extracts(self._source_of(name))
        return df, df.count()

    def _fact(self, name: str) -> tuple[DataFrame, int]:
        if name == "fact_orders":
            customers = self.table("dim_customers").read()
            df = facts.build_order_facts(
                self._orders(), self.sources["src_order_items"], customers
            )
        else:
            orders = self.table("fact_orders").read()
            products = self.table("dim_products").read()
            hot_order_keys = (
                self._orders().hot["order_id"]
                if "fact_orders" in self.selected
                else None
            )
            df = facts.build_order_item_facts(
                self._items(), orders, products, hot_order_keys
            )
        write_metrics = Observation()
        return (
            self.table(name).replace(
                df.observe(write_metrics, F.count("*").alias("rows"))
            ),
            write_metrics.get["rows"],
        )

    def _run(self, name: str) -> None:
        builder = {
            "staging": self._staging,
            "dimension": self._dimension,
            "fact": self._fact,
        }[LAYERS[name]]
        start_time = time.monotonic()
        try:
            df, row_count = builder(name)
            df.createOrReplaceTempView(name)
        except Exception as error:
            self._runs[name] = ModelRun(
                "error", time.monotonic() - start_time, error=str(error)
            )
            raise
        self._runs[name] = ModelRun("success", time.monotonic() - start_time, row_count)
        log.info("%s holds %d rows", name, row_count)

    def _test(self) -> None:
        if checks := [check for check in MART_CHECKS if check.table in self.selected]:
            report = self.table("test_report").replace(
                run_checks(self._stored_marts(), checks)
            )
            for test in report.filter("status = 'fail'").collect():
                log.warning(
                    "%s.%s has %d %s failures",
                    test.model,
                    test.column_name,
                    test.failures,
                    test.test,
                )

    def _outcomes(self) -> DataFrame:
        rows = [
            {
                "build_id": self.build_id,
                "model": name,
                "layer": LAYERS[name],
                **run._asdict(),
            }
            for name, run in self._runs.items()
        ]
        return self.spark.createDataFrame(pa.Table.from_pylist(rows), MODEL_RUN_SCHEMA)
