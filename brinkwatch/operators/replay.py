"""Compute point-in-time scores for each month-end, using only the data pulled by then.

Pulls are aggregated once to the price known at each month-end. Each ticker and month-end pair then becomes a separate
series on its as-of calendar, and all series run through the standard feature pipeline together. A series contains only
the sessions in its last row's lookback window, and a price is replicated only to the month-ends it can affect.
The number of rows generated and shuffled therefore grows linearly with the history rather than quadratically.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions.dates import month_start, utc_date
from brinkwatch.functions.sql import exprs, literal
from brinkwatch.learning.model import Model
from brinkwatch.operators.features import complete_features
from brinkwatch.operators.joins import with_join_hint, estimate_task_count
from brinkwatch.operators.news import (
    daily_partial_aggregates,
    sentiment_from_aggregates,
)
from brinkwatch.operators.prices import (
    FACTOR_LOOKBACK_ROWS,
    normalize_quotes,
    fill_prices,
    filter_to_universe,
    aggregate_per_day,
    price_factors,
)
from brinkwatch.operators.ranking import get_latest_rows
from brinkwatch.runtime import written
from brinkwatch.settings import DEFAULTS, Settings


def _next_month(date_expr: str) -> str:
    return f"add_months({month_start(date_expr)}, 1)"


_KNOWN_FROM = f"{_next_month(utc_date('pulled_at'))} AS known_from"
_SERIES_KEY = "struct(as_of, ticker AS name) AS ticker"

# Approximate number of month-end lookback windows that contain a given price, at 21 sessions per month.
_SERIES_PER_PRICE = FACTOR_LOOKBACK_ROWS // 21


def monthly_prices(
    quotes: DataFrame, issuers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each month's last pulled price per ticker and date. ``known_from`` is the first day of the next month."""
    pulls = (
        normalize_quotes(quotes)
        .where(f"date >= {literal(settings.start_date)}")
        .selectExpr("*", _KNOWN_FROM)
    )
    by_month = aggregate_per_day(
        pulls, {"price": "max_by(price, pulled_at)"}, ["known_from"]
    )
    return written(filter_to_universe(by_month, issuers, settings.start_date))


def _estimate_series_tasks(monthly: DataFrame) -> int:
    """Estimate the number of tasks needed after prices are replicated to their month-ends."""
    return estimate_task_count(
        monthly.sparkSession, _SERIES_PER_PRICE * monthly.count()
    )


def _build_as_of_calendars(monthly: DataFrame) -> DataFrame:
    """Build a calendar of the dates known before each ``as_of``. ``reaches_to`` is its last date's lookback start."""
    days = monthly.groupBy("date").agg(F.expr("min(known_from) AS known_from"))
    return written(
        days.selectExpr("sort_array(collect_list(struct(date, known_from))) AS days")
        .selectExpr(
            "days",
            f"explode(array_distinct(transform(days, day -> {_next_month('day.date')}))) AS as_of",
        )
        .selectExpr(
            "as_of", "filter(days, day -> day.known_from <= as_of).date AS dates"
        )
        .selectExpr(
            "as_of",
            "posexplode(dates) AS (session, date)",
            "size(dates) AS n_sessions",
            f"dates[greatest(0, size(dates) - 1 - {FACTOR_LOOKBACK_ROWS})] AS reaches_to",
        )
    )


def _build_month_end_index(calendars: DataFrame) -> DataFrame:
    """Return one row per ``as_of`` with its chronological ``number`` and ``last_date``. Always safe to broadcast."""
    month_ends = calendars.groupBy("as_of", "reaches_to", "n_sessions").agg(
        F.expr("max(date) AS last_date")
    )
    collected = month_ends.selectExpr("sort_array(collect_list(struct(*))) AS ends")
    return written(
        collected.selectExpr("posexplode(ends) AS (number, month_end)").select(
            "number", "month_end.*"
        )
    )


def _build_price_versions(monthly: DataFrame, month_ends: DataFrame) -> DataFrame:
    """Return each price with its validity range in month-end numbers, from ``first`` up to ``replaced`` (exclusive).

    A price dated before a month-end's lookback window may still be forward-filled into it. It is ``superseded`` once a
    later date has also left the window and has a price that no subsequent pull sets to null.
    """
    month_end_array = (
        month_ends.selectExpr("collect_list(struct(*))").scalar().alias("ends")
    )

    def count_month_ends(column: str, condition: str, output_col: str) -> DataFrame:
        """Count the month-ends matching ``condition`` for each value of a low-cardinality date or month column."""
        distinct_values = (
            monthly.select(column).distinct().select(column, month_end_array)
        )
        return F.broadcast(
            distinct_values.selectExpr(
                column, f"size(filter(ends, e -> {condition})) AS {output_col}"
            )
        )

    n_month_ends = month_ends.count()
    version_window = "PARTITION BY ticker, date ORDER BY known_from DESC"
    later_dates = "PARTITION BY ticker ORDER BY unix_date(date) DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        monthly.join(
            count_month_ends("known_from", "e.as_of < known_from", "first"),
            "known_from",
        )
        .join(
            count_month_ends(
                "date",
                f"e.reaches_to <= date OR e.n_sessions <= {FACTOR_LOOKBACK_ROWS}",
                "out_of_reach",
            ),
            "date",
        )
        .repartition(_estimate_series_tasks(monthly), "ticker")
        .selectExpr(
            "*",
            f"lag(first, 1, {n_month_ends}) OVER ({version_window}) AS replaced",
            f"IF(every(price IS NOT NULL) OVER ({version_window}), greatest(first, out_of_reach), NULL) AS settled",
        )
        .where("price IS NOT NULL")
        .selectExpr(
            "ticker",
            "date",
            "price",
            "first",
            "replaced",
            f"min(settled) OVER ({later_dates}) AS superseded",
        )
    )


def _join_affected_month_ends(versions: DataFrame, month_ends: DataFrame) -> DataFrame:
    """Join each price version to the month-ends whose last row it can affect."""
    return (
        versions.selectExpr("*", "least(replaced, superseded) AS until")
        .where("first < until")
        .selectExpr(
            "ticker", "date", "price", "explode(sequence(first, until - 1)) AS number"
        )
        .join(F.broadcast(month_ends), "number")
    )


def month_end_scores(
    monthly: DataFrame,
    issuers: DataFrame,
    annual_macro: DataFrame | None,
    headlines: DataFrame | None,
    model: Model,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the ``date``, ``price`` and ``score`` of each ticker's latest scored row as of each month's first day."""
    calendars = _build_as_of_calendars(monthly)
    month_ends = _build_month_end_index(calendars)
    calendars = with_join_hint(calendars.drop("reaches_to"))
    versions = _build_price_versions(monthly, month_ends)
    news_aggregates = (
        None if headlines is None else daily_partial_aggregates(headlines, _KNOWN_FROM)
    )

    def get_latest_scores(
        prices: DataFrame,
        news_keys: DataFrame,
        join_key: str,
        n_tasks: int | None = None,
    ) -> DataFrame:
        facts = None
        if news_aggregates is not None:
            news = news_aggregates.join(news_keys, join_key).where(
                "known_from <= as_of"
            )
            facts = sentiment_from_aggregates(
                news.selectExpr("* EXCEPT (ticker)", _SERIES_KEY)
            )
        filled = fill_prices(
            prices.selectExpr("date", "price", _SERIES_KEY),
            calendars,
            facts,
            "as_of",
            n_tasks,
        )
        countries = issuers.selectExpr("ticker AS name", "country")
        factors = price_factors(filled).join(countries, F.expr("ticker.name = name"))
        scored = complete_features(factors, annual_macro, settings).selectExpr(
            "ticker.as_of",
            "ticker.name AS ticker",
            "date",
            "price",
            f"{model.score()} AS score",
        )
        return get_latest_rows(scored, ["as_of", "ticker"], ["price", "score"])

    lookback = _join_affected_month_ends(versions, month_ends).groupBy(
        *exprs("as_of", "ticker", "greatest(date, reaches_to) AS day")
    )
    lookback = lookback.agg(F.expr("max_by(price, date) AS price")).withColumnRenamed(
        "day", "date"
    )
    last_dates = F.broadcast(month_ends.selectExpr("as_of", "last_date AS date"))
    scores = get_latest_scores(
        lookback, last_dates, "date", _estimate_series_tasks(monthly)
    )
    scores = written(scores.join(last_dates, ["as_of", "date"], "semi"))

    # A series loses its last row only to a zero divisor in its lookback. Recompute these rare cases from full history.
    zero_price_tickers = monthly.where("price = 0").select("ticker").distinct()
    versions = written(
        _build_price_versions(
            monthly.join(zero_price_tickers, "ticker", "semi"), month_ends
        )
    )
    candidates = (
        _join_affected_month_ends(versions.where("price = 0"), month_ends)
        .select("ticker", "number", "as_of")
        .distinct()
    )
    unscored_series = written(candidates.join(scores, ["as_of", "ticker"], "anti"))
    if unscored_series.isEmpty():
        return scores
    unscored_series = with_join_hint(unscored_series)
    histories = versions.join(unscored_series, "ticker").where(
        "first <= number AND number < replaced"
    )
    return scores.unionByName(get_latest_scores(histories, unscored_series, "ticker"))


def compute_restatements(
    replayed: DataFrame, final_scores: DataFrame, cutoff: float = DEFAULTS.cutoff
) -> DataFrame:
    """Join each replayed row to its final price and score. ``flipped`` marks scores that crossed ``cutoff``."""
    final = final_scores.selectExpr(
        "ticker", "date", "price AS final_price", "score AS final_score"
    )
    flipped_expr = (
        f"(score >= {literal(cutoff)}) != (final_score >= {literal(cutoff)}) AS flipped"
    )
    return replayed.join(final, ["ticker", "date"], "left").selectExpr(
        "as_of",
        "ticker",
        "date",
        "price",
        "score",
        "final_price",
        "final_score",
        flipped_expr,
    )
