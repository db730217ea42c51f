"""Declarative data quality checks on named tables."""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwatch.operators.rows import union_all, union_tagged

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check(ABC):
    """Base class for single-column checks. Values are pre-aggregated before the shuffle to avoid skew."""

    table: str
    column: str
    name: ClassVar[str]

    @abstractmethod
    def violations(self, tables: Tables) -> DataFrame:
        """Return each invalid `value` with its number of `occurrences`."""

    def failures(self) -> Column:
        """Return the failure count as an aggregate over `violations`. Defaults to the number of invalid rows."""
        return F.coalesce(F.sum("occurrences"), F.lit(0))

    def _value_counts(self, tables: Tables, condition: Column) -> DataFrame:
        grouped = (
            tables[self.table]
            .filter(condition)
            .groupBy(F.col(self.column).alias("value"))
        )
        return grouped.agg(F.count("*").alias("occurrences"))


class RowCheck(Check):
    """Base class for row-level checks, which `run_checks` evaluates in a single scan per table."""

    @abstractmethod
    def fails(self) -> Column:
        """Return a predicate that is true for invalid rows."""

    def violations(self, tables: Tables) -> DataFrame:
        return self._value_counts(tables, self.fails())


class NotNull(RowCheck):
    """Check that the column contains no nulls."""

    name = "not_null"

    def fails(self) -> Column:
        return F.isnull(self.column)


@dataclass(frozen=True)
class AcceptedValues(RowCheck):
    """Check that every non-null value is one of `values`."""

    values: tuple[str, ...]
    name = "accepted_values"

    def fails(self) -> Column:
        return ~F.col(self.column).isin(*self.values)


class Unique(Check):
    """Check that non-null values are unique. Each duplicated value counts as one failure."""

    name = "unique"

    def violations(self, tables: Tables) -> DataFrame:
        return self._value_counts(tables, F.isnotnull(self.column)).filter(
            "occurrences > 1"
        )

    def failures(self) -> Column:
        return F.count("*")


@dataclass(frozen=True)
class Relationship(Check):
    """Check that every non-null foreign key exists in `parent`. `parent_column` defaults to `column`."""

    parent: str
    parent_column: str | None = None
    name = "relationships"

    def violations(self, tables: Tables) -> DataFrame:
        parent_keys = (
            tables[self.parent]
            .select(F.col(self.parent_column or self.column).alias("value"))
            .distinct()
        )
        return self._value_counts(tables, F.isnotnull(self.column)).join(
            parent_keys, "value", "left_anti"
        )


def _check_status(failures_column: str) -> Column:
    return F.when(F.col(failures_column) == 0, "pass").otherwise("fail")


def violations(tables: Tables, checks: Iterable[Check]) -> DataFrame:
    """Return the violations of all checks as `table_name`, `column_name`, `value` and `occurrences`."""
    return union_all(
        check.violations(tables).select(
            F.lit(check.table).alias("table_name"),
            F.lit(check.column).alias("column_name"),
            F.col("value").cast("string"),
            "occurrences",
        )
        for check in checks
    )


def run_checks(tables: Tables, checks: Iterable[Check]) -> DataFrame:
    """Run checks independently, returning one row each: `model`, `column_name`, `test`, `failures`, `status`."""

    def build_result(check: Check, failure_count: Column) -> Column:
        return F.struct(
            F.lit(check.table), F.lit(check.column), F.lit(check.name), failure_count
        )

    def summarize(df: DataFrame, results: list[Column]) -> DataFrame:
        return df.agg(F.array(*results).alias("outcomes"))

    summaries = []
    results_by_table = defaultdict(list)
    for check in checks:
        if isinstance(check, RowCheck):
            results_by_table[check.table].append(
                build_result(check, F.count_if(check.fails()))
            )
        else:
            summaries.append(
                summarize(
                    check.violations(tables), [build_result(check, check.failures())]
                )
            )
    summaries += [
        summarize(tables[table], results) for table, results in results_by_table.items()
    ]
    report = (
        union_all(summaries)
        .select(F.inline("outcomes"))
        .toDF("model", "column_name", "test", "failures")
    )
    return report.withColumn("status", _check_status("failures"))


def profile_nulls(tables: Tables) -> DataFrame:
    """Return one row per column of each table with its null count, scanning each table once."""

    def count_nulls(df: DataFrame) -> DataFrame:
        non_null_counts = ", ".join(
            f"'{column}', count(`{column}`)" for column in df.columns
        )
        return (
            df.selectExpr("count(*) AS row_count", f"map({non_null_counts}) AS filled")
            .selectExpr("row_count", "explode(filled) AS (column_name, filled_rows)")
            .selectExpr(
                "column_name", "row_count", "row_count - filled_rows AS null_rows"
            )
        )

    profiles = union_tagged(
        {name: count_nulls(df) for name, df in tables.items()}, "table_name"
    )
    return profiles.withColumn("status", _check_status("null_rows"))
