"""Maintain the latest-balance flag on the most recent cash balance of each account series."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwatch.functions.times import timestamp_literal
from martwatch.operators.ordering import slice_large_groups, with_row_number
from martwatch.operators.rows import latest_rows
from martwatch.sources.table import Table

SERIES_KEY = ("account_nk", "valuation_date_type", "source_system")
LATEST_BALANCE_FILTER = "valuation_entity_type = 'CASH_BALANCE' AND is_current = 'Y' AND is_latest_balance = 'Y'"
_NON_NULL_KEYS_FILTER = " AND ".join(
    f"{column} IS NOT NULL" for column in (*SERIES_KEY, "effective_date")
)


def clear_superseded_flags(
    valuations: DataFrame, run_started: datetime, keep_one: bool = False
) -> DataFrame:
    """Return all valuations, clearing the flag on each balance superseded by one with the same or a later date.

    Balances tied for the latest date all lose the flag, and those with a null series key or date
    are unchanged. With `keep_one`, only the balance ranked first by `rank_balances` keeps it instead.
    Only eligible balances are shuffled, and by their unique id, so a long series doesn't cause skew.
    """
    is_eligible = F.expr(
        LATEST_BALANCE_FILTER
        if keep_one
        else f"{LATEST_BALANCE_FILTER} AND {_NON_NULL_KEYS_FILTER}"
    )
    daily_balances = (
        valuations.filter(is_eligible)
        .groupBy(*SERIES_KEY, "effective_date")
        .agg(
            F.max("valuation_id").alias("valuation_id"), F.count("*").alias("balances")
        )
    )
    latest_balances = latest_rows(daily_balances, SERIES_KEY, ["effective_date"])
    retained_ids = (
        latest_balances if keep_one else latest_balances.filter("balances = 1")
    ).selectExpr("valuation_id", "true AS stays")
    is_superseded = F.isnull("stays")
    updates = {
        "is_latest_balance": F.when(is_superseded, "N").otherwise(
            F.col("is_latest_balance")
        ),
        "updated_time_stamp": F.when(
            is_superseded, timestamp_literal(run_started)
        ).otherwise(F.col("updated_time_stamp")),
    }
    updated_balances = (
        valuations.filter(is_eligible)
        .join(retained_ids, "valuation_id", "left")
        .withColumns(updates)
    )
    return valuations.filter(~is_eligible.eqNullSafe(True)).unionByName(
        updated_balances.drop("stays")
    )


def update_latest_flags(
    table: Table, valuations: DataFrame, run_started: datetime, keep_one: bool = False
) -> DataFrame:
    """Apply `clear_superseded_flags` to a stored table in one commit, and return the table.

    Rows of `valuations` with new ids are inserted first. Existing rows are not overwritten by the input.
    """
    if table.exists():
        stored = table.read()
        valuations = stored.unionByName(
            valuations.join(stored, "valuation_id", "left_anti")
        )
    return table.replace(clear_superseded_flags(valuations, run_started, keep_one))


def rank_balances(valuations: DataFrame) -> DataFrame:
    """Rank each series' flagged balances by descending date, then descending id, and flag only the first as latest."""
    flagged = valuations.filter(LATEST_BALANCE_FILTER).select(
        "valuation_id", F.struct(*SERIES_KEY).alias("series"), "effective_date"
    )
    sort_order = [F.desc_nulls_last("effective_date"), F.desc("valuation_id")]
    return with_row_number(
        *slice_large_groups(flagged, ["series"], sort_order)
    ).selectExpr(
        "valuation_id",
        "series.*",
        "effective_date",
        "position",
        "if(position = 1, 'Y', 'N') AS is_latest_balance",
    )
