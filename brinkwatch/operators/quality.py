"""Data quality checks for raw data: quote validation and reporting on failed pulls."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions.dates import utc_date
from brinkwatch.functions.numbers import finite_or_null
from brinkwatch.functions.sql import exprs, literal
from brinkwatch.operators.joins import lookup_join, salted_join
from brinkwatch.operators.prices import trading_calendar
from brinkwatch.settings import DEFAULTS
from brinkwatch.sources.feeds import parse_feeds
from brinkwatch.sources.indicators import parse_responses

DUPLICATES_PER_TASK = 100_000


def judge_quotes(
    quotes: DataFrame,
    issuers: DataFrame,
    start_date: date = DEFAULTS.start_date,
    copies_per_task: int = DUPLICATES_PER_TASK,
) -> DataFrame:
    """Label each quote with the first matching ``verdict`` and a ``status`` of ``accepted`` or ``quarantined``.

    Duplicates are counted instead of shuffled, then exploded back into rows in chunks. The latest pull per day is
    found by aggregation and joined on the full pull key, so a frequently polled ticker does not cause skew.
    The issuer table is broadcast if it is small; otherwise the join salts skewed tickers.
    """
    pull_key = ["ticker", "trade_date", "pulled_at"]
    deduped = quotes.groupBy(*pull_key).agg(
        *exprs(
            "first(adj_close) AS adj_close",
            "first(volume) AS volume",
            "count(*) - 1 AS n_repeats",
        )
    )
    deduped = lookup_join(
        deduped, issuers.selectExpr("ticker", "true AS is_known"), ["ticker"], "left"
    )
    latest = quotes.groupBy("ticker", "trade_date").agg(
        *exprs("max(pulled_at) AS pulled_at", "true AS is_latest")
    )
    out_of_scope_cases = f"""WHEN is_known IS NULL THEN 'unknown_ticker'
        WHEN trade_date < {literal(start_date)} THEN 'before_start'"""
    verdict_expr = f"""CASE {out_of_scope_cases}
        WHEN is_repeat THEN 'repeated'
        WHEN is_latest IS NULL THEN 'superseded'
        WHEN {finite_or_null("adj_close")} IS NULL THEN 'no_price'
        WHEN adj_close <= 0 THEN 'not_positive'
        ELSE 'ok' END"""
    duplicates = (
        deduped.where("n_repeats > 0")
        .selectExpr(
            "*", f"explode(sequence(0, n_repeats - 1, {copies_per_task})) AS n_before"
        )
        .repartition(*pull_key, "n_before")
        .selectExpr(
            "*", f"int(least(n_repeats - n_before, {copies_per_task})) AS n_in_chunk"
        )
        .selectExpr("*", "explode(array_repeat(true, n_in_chunk)) AS is_repeat")
    )
    return (
        deduped.join(latest.hint("merge"), pull_key, "left")
        .unionByName(duplicates, allowMissingColumns=True)
        .selectExpr(*quotes.columns, f"{verdict_expr} AS verdict")
        .selectExpr("*", "IF(verdict = 'ok', 'accepted', 'quarantined') AS status")
    )


def summarize_verdicts(labeled_quotes: DataFrame) -> DataFrame:
    """Return the row count and date range per ticker and verdict."""
    return labeled_quotes.groupBy("ticker", "verdict").agg(
        *exprs(
            "count(*) AS n_rows",
            "min(trade_date) AS first_date",
            "max(trade_date) AS last_date",
        )
    )


def session_coverage(prices: DataFrame) -> DataFrame:
    """Return each calendar date with its one-based ``session`` number and counts of quoted and priced tickers."""
    counts = prices.groupBy("date").agg(
        *exprs("count(*) AS n_quoted", "count(price) AS n_priced")
    )
    session_counts = counts.join(F.broadcast(trading_calendar(counts)), "date")
    return session_counts.selectExpr(
        "date", "session + 1 AS session", "n_quoted", "n_priced"
    )


def sheet_drift(
    cells: DataFrame, prices: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Compare unfilled ``cells`` with current prices per sheet and ticker, on dates with a positive current price.

    ``n_days`` counts the dates where the sheet price is also positive, and ``n_gaps`` counts the rest. A constant
    ratio other than 1 indicates a later price adjustment and does not affect returns. ``distorts_returns`` flags sheet
    columns whose ratio varies by more than ``tolerance``; gaps never trigger it.
    """
    return (
        salted_join(
            cells.withColumnRenamed("price", "cached_price"),
            prices.where("price > 0"),
            ["ticker", "date"],
        )
        .selectExpr(
            "sheet_id",
            "ticker",
            "IF(cached_price > 0, cached_price / price, NULL) AS ratio",
        )
        .groupBy("sheet_id", "ticker")
        .agg(
            *exprs(
                "count(ratio) AS n_days",
                "count_if(ratio IS NULL) AS n_gaps",
                "min(ratio) AS min_ratio",
                "max(ratio) AS max_ratio",
            )
        )
        .selectExpr(
            "*",
            f"n_days > 0 AND max_ratio > min_ratio * {literal(1 + tolerance)} AS distorts_returns",
        )
    )


def source_health(
    feeds: DataFrame, indicators: DataFrame, feed_limit: int = DEFAULTS.feed_limit
) -> DataFrame:
    """Count responses and distinct tickers or countries per source, pull date and outcome.

    Responses are classified map-side, so only outcomes are shuffled, never payloads.
    """
    outcome_expr = f"""CASE
        WHEN payload IS NULL THEN 'no_payload'
        WHEN items IS NULL THEN 'unreadable'
        WHEN size(items) = 0 THEN 'empty'
        WHEN size(items) > {feed_limit} THEN 'over_limit'
        ELSE 'ok' END"""
    base_cols = ("response_id", f"{utc_date('pulled_at')} AS pull_date")
    news = parse_feeds(feeds).selectExpr(
        "'news' AS source", *base_cols, "ticker AS key", f"{outcome_expr} AS outcome"
    )
    macro = parse_responses(indicators).selectExpr(
        "'macro' AS source", *base_cols, "country AS key", "outcome"
    )
    return (
        news.unionByName(macro)
        .distinct()
        .groupBy("source", "pull_date", "outcome")
        .agg(*exprs("count(*) AS n_responses", "count(DISTINCT key) AS n_keys"))
    )


def summarize_table(source: str, df: DataFrame, key_col: str) -> DataFrame:
    """Return a single row with a stored table's row count, distinct key count and date range."""
    return df.selectExpr(
        f"{literal(source)} AS source",
        "count(*) AS n_rows",
        f"count(DISTINCT {key_col}) AS n_keys",
        "min(date) AS first_date",
        "max(date) AS last_date",
    )
