"""Match each headline to the next quote with a forward as-of join.

A time range join would pair each headline of a high-volume ticker with three days of pulls. Instead, headlines and
quotes are unioned into one timeline and range-partitioned. Each headline takes the next quote in its own partition,
falling back to a summary with one row per partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions.dates import utc_date
from brinkwatch.operators.joins import lookup_join
from brinkwatch.operators.ranking import partition_by_sorted_range
from brinkwatch.runtime import checkpointed

MAX_WAIT_HOURS = 72

_DAY_KEY = ["ticker", "day"]


def max_lookahead_days(wait_hours: int) -> int:
    """Return the maximum number of days between a headline's date and its quote's pull date."""
    return -(-wait_hours // 24)


def _get_candidate_quotes(
    pulls: DataFrame, news_days: DataFrame, wait_hours: int
) -> DataFrame:
    """Return the best candidate ``quote`` per pull timestamp for each news day it could match.

    A quote only matches news on or before its trade date. Of the quotes pulled after a news day, only the first is kept.
    """
    pull_date = utc_date("pulled_at")
    exploded = pulls.selectExpr(
        "ticker",
        "date",
        "pulled_at",
        "struct(pulled_at, -unix_date(date) AS age, price) AS quote",
        f"explode(sequence(date_sub({pull_date}, {max_lookahead_days(wait_hours)}), {pull_date})) AS day",
    )
    return (
        lookup_join(
            exploded.where("day <= date"), checkpointed(news_days), _DAY_KEY, "semi"
        )
        .groupBy(
            *_DAY_KEY,
            F.expr(f"IF(day = {pull_date}, pulled_at, NULL) AS same_day_pull"),
        )
        .agg(F.expr("min(quote) AS quote"))
        .selectExpr(*_DAY_KEY, "quote.pulled_at AS instant", "quote")
    )


def join_next_quotes(
    headlines: DataFrame, pulls: DataFrame, wait_hours: int = MAX_WAIT_HOURS
) -> DataFrame:
    """Join each headline to the earliest priced pull within ``wait_hours`` for the same or a later trade date.

    Ties on pull time go to the latest trade date. ``headlines`` must be unique by ID; ``pulls`` may have duplicates.
    """
    news = headlines.selectExpr(
        "headline_id",
        "ticker",
        "published_utc AS instant",
        f"{utc_date('instant')} AS day",
    )
    candidates = _get_candidate_quotes(
        pulls.where("price IS NOT NULL"), news.select(*_DAY_KEY).distinct(), wait_hours
    )
    events = news.unionByName(candidates, allowMissingColumns=True)
    partitioned = partition_by_sorted_range(
        events, [*_DAY_KEY, F.desc("instant"), F.asc_nulls_first("headline_id")]
    )

    # Only a day that continues from the previous partition has a fallback, so there is at most one row per partition.
    preceding_window = "PARTITION BY ticker, day ORDER BY _range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    fallback_quotes = (
        partitioned.groupBy(*_DAY_KEY, "_range")
        .agg(F.expr("min(quote) AS quote"))
        .selectExpr(
            *_DAY_KEY, "_range", f"min(quote) OVER ({preceding_window}) AS inherited"
        )
        .where("inherited IS NOT NULL")
    )
    local_window = (
        "PARTITION BY ticker, day, _range ORDER BY _serial ROWS UNBOUNDED PRECEDING"
    )
    within_tolerance = f"unix_micros(found.pulled_at) - unix_micros(instant) <= {wait_hours * 3_600_000_000}"
    return (
        partitioned.selectExpr(
            "*", f"last(quote, true) OVER ({local_window}) AS nearest"
        )
        .where("headline_id IS NOT NULL")
        .join(F.broadcast(fallback_quotes), [*_DAY_KEY, "_range"], "left")
        .selectExpr(
            "headline_id", "ticker", "instant", "coalesce(nearest, inherited) AS found"
        )
        .withColumn("found", F.expr(f"IF({within_tolerance}, found, NULL)"))
        .selectExpr(
            "headline_id",
            "ticker",
            "instant AS published_utc",
            "found.pulled_at AS quote_pulled_at",
            "date_from_unix_date(-found.age) AS trade_date",
            "found.price",
        )
    )
