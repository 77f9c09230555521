"""Detect which stored feature rows are changed by newly pulled quotes and headlines."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions.sql import exprs, literal
from brinkwatch.operators.joins import with_join_hint
from brinkwatch.operators.prices import FACTOR_LOOKBACK_ROWS
from brinkwatch.runtime import create_local_dataframe
from brinkwatch.schemas import FEATURES

CHANGE_TOLERANCE = 1e-7

_VALUE_COLUMNS = ("price", *FEATURES)
_CALENDAR_SCHEMA = {
    "session": "int",
    "date": "date",
    "n_sessions": "int",
    "reaches_to": "date",
}


def _diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rows inserted, deleted or updated between ``old`` and ``new``."""
    value_struct = f"struct({', '.join(_VALUE_COLUMNS)})"
    has_changed = " OR ".join(
        f"coalesce(abs(new.{name} - old.{name}) > {literal(CHANGE_TOLERANCE)}, NOT new.{name} <=> old.{name})"
        for name in _VALUE_COLUMNS
    )
    return (
        old.selectExpr("date", "ticker", f"{value_struct} AS old")
        .join(
            new.selectExpr("date", "ticker", f"{value_struct} AS new"),
            ["date", "ticker"],
            "full",
        )
        .where(has_changed)
        .selectExpr(
            "date",
            "ticker",
            "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change",
            "coalesce(new, old) AS shown",
        )
        .selectExpr("date", "ticker", "change", "shown.*")
    )


def refresh_calendar(
    trading_days: DataFrame, since: datetime
) -> tuple[DataFrame, date | None]:
    """Return the numbered trading calendar and its earliest date first pulled at or after ``since``, if any."""
    days = sorted(
        trading_days.selectExpr(
            "date", f"first_pulled_at >= {literal(since)} AS is_new"
        ).collect()
    )
    rows = [
        (i, day.date, len(days), days[max(i - FACTOR_LOOKBACK_ROWS, 0)].date)
        for i, day in enumerate(days)
    ]
    return create_local_dataframe(
        trading_days.sparkSession, rows, _CALENDAR_SCHEMA
    ), next((day.date for day in days if day.is_new), None)


def find_affected_tickers(
    new_pulls: DataFrame, issuers: DataFrame, calendar: DataFrame, new_date: date | None
) -> DataFrame:
    """Return each affected ticker with its first affected date and the start of that date's factor lookback window.

    ``new_pulls`` holds the tickers and dates of newly pulled data. A new calendar date affects every issuer.
    """
    if new_date:
        new_pulls = new_pulls.unionByName(
            issuers.selectExpr("ticker", f"{literal(new_date)} AS date")
        )
    by_ticker = new_pulls.join(F.broadcast(calendar), "date").groupBy("ticker")
    return by_ticker.agg(
        *exprs("min(date) AS changed_from", "min(reaches_to) AS needed_from")
    )


def compute_feature_changes(
    stored: DataFrame, recomputed: DataFrame, affected: DataFrame
) -> DataFrame:
    """Return the inserts, updates and deletes that turn ``stored`` into ``recomputed`` in the affected date ranges."""
    min_date = affected.selectExpr("min(changed_from)").first()[0] or date.max
    stored, affected = stored.where(f"date >= {literal(min_date)}"), with_join_hint(
        affected
    )
    old, new = (
        df.join(affected, "ticker").where("date >= changed_from")
        for df in (stored, recomputed)
    )
    return _diff_rows(old, new)
