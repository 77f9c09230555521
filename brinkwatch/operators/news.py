"""Headline processing: the news table, daily sentiment features and archive reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions.dates import utc_date
from brinkwatch.functions.numbers import finite_or_null
from brinkwatch.functions.sql import exprs, literal
from brinkwatch.functions.text import search_term, tokens
from brinkwatch.operators.ranking import get_top_rows
from brinkwatch.operators.sentiment import with_sentiment
from brinkwatch.settings import DEFAULTS
from brinkwatch.sources.feeds import feed_entries

NEGATIVE_THRESHOLD = -0.2
MAX_HEADLINES_SHOWN = 50

FINITE_SENTIMENT = finite_or_null("sentiment")
IS_NEGATIVE = f"({FINITE_SENTIMENT} < {literal(NEGATIVE_THRESHOLD)})"

_PARTIAL_AGGREGATES = {
    "tone_sum": f"sum({FINITE_SENTIMENT})",
    "n_scored": f"count({FINITE_SENTIMENT})",
    "n_negative": f"count_if({IS_NEGATIVE})",
    "n_rows": "count(*)",
}
_FEATURES_FROM_AGGREGATES = (
    "try_divide(tone_sum, n_scored) AS news_sent_mean",
    "n_scored AS news_sent_count",
    "n_negative / n_rows AS news_sent_neg_rate",
)
_DERIVED_COLUMNS = (
    f"{search_term('ticker')} AS query",
    f"{utc_date('published_utc')} AS date",
)

# 2 ** 14 registers give a standard error of 0.8%; small sets are counted almost exactly.
_SKETCH_BITS = 14


def news_from_feeds(
    responses: DataFrame,
    lexicon: DataFrame,
    lookback_days: int = DEFAULTS.lookback_days,
    feed_limit: int = DEFAULTS.feed_limit,
) -> DataFrame:
    """Filter each response's first ``feed_limit`` entries to the lookback window and score their sentiment.

    The window is relative to the pull date rather than the current date, so reruns are deterministic.
    """
    entries = feed_entries(responses, feed_limit)
    recent = entries.where(
        f"{utc_date('published_utc')} >= date_sub({utc_date('pulled_at')}, {lookback_days})"
    )
    return with_sentiment(recent, lexicon, ["response_id", "entry_pos"]).selectExpr(
        "*", *_DERIVED_COLUMNS
    )


def news_from_archive(headlines: DataFrame) -> DataFrame:
    """Convert archived headlines to the news table format: text is never null and sentiment is finite or null."""
    return headlines.selectExpr(
        "headline_id",
        "published_utc",
        "ticker",
        "coalesce(title, '') AS title",
        f"{FINITE_SENTIMENT} AS sentiment",
        "coalesce(link, '') AS link",
        *_DERIVED_COLUMNS,
    )


def daily_partial_aggregates(news: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute sums and counts per ticker, UTC day and ``extra_keys``. Unlike the features, these are additive."""
    keys = exprs("ticker", f"{utc_date('published_utc')} AS date", *extra_keys)
    agg_exprs = exprs(
        *(f"{agg_expr} AS {name}" for name, agg_expr in _PARTIAL_AGGREGATES.items())
    )
    return news.where("published_utc IS NOT NULL").groupBy(*keys).agg(*agg_exprs)


def sentiment_from_aggregates(partials: DataFrame) -> DataFrame:
    """Merge partial aggregates into the news features per ticker and day."""
    totals = partials.groupBy("ticker", "date").agg(
        *exprs(*(f"sum({name}) AS {name}" for name in _PARTIAL_AGGREGATES))
    )
    return totals.selectExpr("ticker", "date", *_FEATURES_FROM_AGGREGATES)


def daily_sentiment(news: DataFrame) -> DataFrame:
    """Compute the three news features per ticker and UTC day from a batch or streaming DataFrame.

    The mean and count include only headlines with a sentiment score; the negative rate is over all headlines.
    """
    return daily_partial_aggregates(news).selectExpr(
        "ticker", "date", *_FEATURES_FROM_AGGREGATES
    )


def session_sentiment(news: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the news features per trading session, rolling news on unpriced days to the ticker's next session.

    ``n_moved`` counts the headlines rolled forward. News before a ticker's first session or after its last is dropped.
    Headlines are pre-aggregated by day, so the next-session window has at most two rows per ticker and day.
    """
    sessions = prices.where("price IS NOT NULL").selectExpr(
        "ticker", "date", "date AS session_date"
    )
    desc_window = "PARTITION BY ticker ORDER BY date DESC"
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    sum_exprs = (f"sum({name}) AS {name}" for name in _PARTIAL_AGGREGATES)
    return (
        daily_partial_aggregates(news)
        .unionByName(sessions, allowMissingColumns=True)
        .selectExpr(
            "ticker",
            "date AS published",
            *_PARTIAL_AGGREGATES,
            f"min(session_date) OVER ({desc_window}) AS next_session",
            f"min(session_date) OVER ({desc_window} {unbounded_frame}) AS first_session",
        )
        .where(
            "n_rows IS NOT NULL AND next_session IS NOT NULL AND published >= first_session"
        )
        .groupBy("ticker", "next_session")
        .agg(
            *exprs(
                *sum_exprs, "sum(IF(published < next_session, n_rows, 0)) AS n_moved"
            )
        )
        .selectExpr(
            "ticker", "next_session AS date", *_FEATURES_FROM_AGGREGATES, "n_moved"
        )
    )


def get_latest_headlines(news: DataFrame, k: int = MAX_HEADLINES_SHOWN) -> DataFrame:
    """Return each ticker's ``k`` latest dated headlines from the archive or the news table, with their ``rank``."""
    tiebreaker = (
        "headline_id" if "headline_id" in news.columns else "response_id, entry_pos"
    )
    return get_top_rows(
        news.where("published_utc IS NOT NULL"),
        ["ticker"],
        f"published_utc DESC, {tiebreaker}",
        k,
    )


def estimate_distinct_stories(headlines: DataFrame) -> DataFrame:
    """Count rows and estimate distinct links per ticker and year, per ticker, per year and overall.

    A single scan builds HyperLogLog sketches per ticker and year, which are merged for the coarser grouping levels.
    """
    sketches = (
        headlines.where("published_utc IS NOT NULL AND link != ''")
        .groupBy(*exprs("ticker", f"year({utc_date('published_utc')}) AS year"))
        .agg(
            *exprs(
                "count(*) AS n_rows", f"hll_sketch_agg(link, {_SKETCH_BITS}) AS links"
            )
        )
    )
    estimates = sketches.cube("ticker", "year").agg(
        *exprs(
            "array('ticker_year', 'ticker', 'year', 'total')[grouping_id()] AS level",
            "sum(n_rows) AS n_rows",
            "hll_sketch_estimate(hll_union_agg(links)) AS n_stories",
        )
    )
    return estimates.selectExpr(
        "level",
        "coalesce(ticker, 'ALL') AS ticker",
        "coalesce(year, 0) AS year",
        "n_rows",
        "n_stories",
    )


def find_out_of_lexicon_words(
    headlines: DataFrame, lexicon: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Return the tokens missing from the lexicon that occur in at least ``min_share`` of the negative headlines.

    The counts are exact: partial aggregation already reduces a frequent token to one row per task.
    """
    negative = headlines.where(IS_NEGATIVE)
    n_total = negative.select("headline_id").distinct().count()
    return (
        negative.selectExpr("headline_id", "title")
        .distinct()
        .selectExpr(f"explode(array_distinct({tokens('lower(title)')})) AS token")
        .groupBy("token")
        .agg(F.expr("count(*) AS n_headlines"))
        .where(f"n_headlines / {max(n_total, 1)} >= {literal(min_share)}")
        .join(lexicon, "token", "anti")
        .selectExpr("token", "n_headlines", f"{n_total}L AS n_total")
    )
