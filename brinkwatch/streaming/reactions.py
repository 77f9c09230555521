"""Join the headline stream to the quote stream, allowing arbitrarily late data on either side."""

from pyspark.sql import DataFrame, SparkSession

from brinkwatch.functions.dates import utc_date
from brinkwatch.operators.news import IS_NEGATIVE
from brinkwatch.operators.prices import normalize_quotes
from brinkwatch.operators.reactions import (
    MAX_WAIT_HOURS,
    join_next_quotes,
    max_lookahead_days,
)
from brinkwatch.runtime import checkpointed
from brinkwatch.schemas import PRICES
from brinkwatch.sources.landed import LandingZone
from brinkwatch.sources.workspace import Workspace
from brinkwatch.streaming.runner import run_stream

_HEADLINES_SCHEMA = {
    "headline_id": "bigint",
    "ticker": "string",
    "published_utc": "timestamp",
}
_MATCHES_SCHEMA = {
    **_HEADLINES_SCHEMA,
    "quote_pulled_at": "timestamp",
    "trade_date": "date",
    "price": "double",
    "day": "date",
}
_PULLS_SCHEMA = {**PRICES, "pulled_at": "timestamp", "day": "date"}


def _expand_day_range(rows: DataFrame, first: int, last: int) -> DataFrame:
    """Return the distinct ``(ticker, day)`` keys at day offsets ``first`` through ``last`` from each row."""
    day_range_expr = (
        f"explode(sequence(date_add(day, {first}), date_add(day, {last}))) AS day"
    )
    return rows.selectExpr("ticker", day_range_expr).distinct()


def stream_headline_next_quote(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    wait_hours: int = MAX_WAIT_HOURS,
) -> DataFrame:
    """Maintain a forward as-of join from each negative headline to the next quote.

    Pulls are stored in a log table. Each micro-batch recomputes matches only for the tickers and days affected by
    its headlines or quotes, and joins them only to the logged pulls within their lookahead window.
    """
    landing_zone = LandingZone(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    pull_log = workspace.by_day(
        "live/pull_log", _PULLS_SCHEMA, ["ticker", "date", "pulled_at"], day="day"
    )
    match_table = workspace.by_day(
        "live/headline_quotes", _MATCHES_SCHEMA, ["headline_id"], day="day"
    )
    lookahead_days = max_lookahead_days(wait_hours)
    news_day_expr = f"{utc_date('published_utc')} AS day"

    def update_matches(batch: DataFrame, _: int) -> None:
        events = checkpointed(batch.distinct())
        new_pulls = events.where("headline_id IS NULL")
        new_headlines = events.where("headline_id IS NOT NULL")
        pull_log.upsert(new_pulls)
        affected_matches = match_table.matching(
            _expand_day_range(new_pulls, -lookahead_days, 0)
        )
        headlines = checkpointed(
            affected_matches.select(*_HEADLINES_SCHEMA)
            .union(new_headlines.select(*_HEADLINES_SCHEMA))
            .distinct()
        )
        candidate_pulls = checkpointed(
            pull_log.matching(
                _expand_day_range(
                    headlines.selectExpr("ticker", news_day_expr), 0, lookahead_days
                )
            )
        )
        match_table.upsert(
            join_next_quotes(headlines, candidate_pulls, wait_hours).selectExpr(
                "*", news_day_expr
            )
        )

    negative_headlines = (
        landing_zone.stream("headlines")
        .where(f"published_utc IS NOT NULL AND {IS_NEGATIVE}")
        .select(*_HEADLINES_SCHEMA)
    )
    valid_quotes = normalize_quotes(landing_zone.stream("daily_quotes")).where(
        "price IS NOT NULL"
    )
    pulls = valid_quotes.selectExpr(
        *PRICES, "pulled_at", f"{utc_date('pulled_at')} AS day"
    )
    run_stream(
        negative_headlines.unionByName(pulls, allowMissingColumns=True),
        workspace,
        "headline_quotes",
        update_matches,
        every,
    )
    return match_table.read_or_empty().drop("day")
