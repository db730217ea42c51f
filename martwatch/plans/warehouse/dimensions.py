"""SCD Type 2 customer and product dimensions and their storage."""

from collections.abc import Collection
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwatch.functions.text import is_selected
from martwatch.operators.history import (
    DimensionSpec,
    compute_cdc_delta,
    current_rows,
    compute_snapshot_delta,
    build_initial_versions,
    number_versions,
    settle_versions,
)
from martwatch.plans.warehouse.staging import get_earlier_extracts, get_latest_extract
from martwatch.sources.table import KeyedTable

_CONTACT_COLUMNS = (
    "first_name",
    "last_name",
    "email",
    "phone",
    "address",
    "city",
    "state",
    "zip_code",
)
_CUSTOMER_COLUMNS = (*_CONTACT_COLUMNS, "status")
_PRODUCT_COLUMNS = ("name", "category", "price", "cost", "supplier", "status")

CUSTOMERS = DimensionSpec(
    "customer_id",
    "customer_sk",
    _CUSTOMER_COLUMNS,
    tracked=_CUSTOMER_COLUMNS,
    clock="updated_at",
)
PRODUCTS = DimensionSpec(
    "product_id",
    "product_sk",
    _PRODUCT_COLUMNS,
    tracked=_PRODUCT_COLUMNS,
    clock="updated_at",
)
CUSTOMER_CONTACTS = replace(CUSTOMERS, tracked=_CONTACT_COLUMNS, clock=None)

# Batch size for merging a backlog of extracts. Bounds the number of rows aggregated per key.
EXTRACTS_PER_COMMIT = 366


def build_full_history(extracts: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Build the full dimension history from the extracts without writing it."""
    return compute_snapshot_delta(extracts, spec).drop("change_kind")


def compute_latest_extract_delta(extracts: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return the rows the latest extract expires or inserts in the dimension built from all earlier extracts."""
    current_versions = current_rows(
        build_full_history(get_earlier_extracts(extracts), spec)
    )
    return compute_snapshot_delta(get_latest_extract(extracts), spec, current_versions)


class DimensionTable:
    """An SCD Type 2 dimension table partitioned by `is_current`.

    Each load writes only its delta and commits expired and new versions atomically, so an interruption never
    leaves a key with zero or two current rows. Load a table from snapshot extracts or CDC records, not both.
    """

    def __init__(self, spark: SparkSession, path: str, spec: DimensionSpec) -> None:
        self.spec = spec
        self.table = KeyedTable(
            spark, path, partial(settle_versions, spec=spec), ["is_current"], [spec.key]
        )

    def read(self) -> DataFrame:
        """Read all versions of all keys."""
        return self.table.read()

    def load_extracts(self, extracts: DataFrame) -> DataFrame:
        """Merge the extracts that haven't been loaded yet, oldest first, and return the dimension."""
        loaded_dates = self.table.progress("extracts", [])
        pending_dates = sorted(set(self._dates(extracts)) - set(loaded_dates))
        if loaded_dates and pending_dates and pending_dates[0] < loaded_dates[-1]:
            raise ValueError(
                f"the extract of {pending_dates[0]} is older than that of {loaded_dates[-1]}, which is loaded"
            )
        for start in range(0, len(pending_dates), EXTRACTS_PER_COMMIT):
            batch_dates = pending_dates[start : start + EXTRACTS_PER_COMMIT]
            batch = extracts.filter(
                F.col(self.spec.date).between(batch_dates[0], batch_dates[-1])
            )
            current_versions = (
                current_rows(self.read()) if self.table.exists() else None
            )
            loaded_dates = [*loaded_dates, *batch_dates]
            self.table.upsert(
                compute_snapshot_delta(batch, self.spec, current_versions).drop(
                    "change_kind"
                ),
                extracts=loaded_dates,
            )
        if not self.table.exists():
            self.table.create(build_initial_versions(extracts, self.spec).schema)
        return self.read()

    def full_refresh(self, extracts: DataFrame) -> DataFrame:
        """Overwrite the dimension with the latest extract, discarding its history, and return it."""
        dates = self._dates(extracts)
        latest_extract = extracts.filter(
            F.col(self.spec.date) == max(dates, default=None)
        )
        return self.table.replace(
            build_initial_versions(latest_extract, self.spec), extracts=dates
        )

    def apply_changes(self, changes: DataFrame, **progress: int) -> DataFrame:
        """Upsert CDC records, looking up only the affected keys, and return the dimension."""
        current_versions = (
            current_rows(self.table.lookup(changes.select(self.spec.key)))
            if self.table.exists()
            else None
        )
        self.table.upsert(
            compute_cdc_delta(changes, self.spec, current_versions).drop("change_kind"),
            **progress,
        )
        return self.read()

    def versions(
        self, keys: Collection[str] = (), current_only: bool = False
    ) -> DataFrame:
        """Return the ranked versions of the given keys (default: all); `position` 1 is the current version."""
        ranked_versions = number_versions(
            self.read().filter(is_selected(self.spec.key, keys)), self.spec
        )
        return current_rows(ranked_versions) if current_only else ranked_versions

    def _dates(self, extracts: DataFrame) -> list[str]:
        return sorted(
            row[0].isoformat()
            for row in extracts.select(self.spec.date).distinct().collect()
        )
