"""Operators for watchlists: user-defined sets of tickers and their settings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions.numbers import nine_places
from brinkwatch.functions.sql import array, exprs, literal, struct
from brinkwatch.functions.text import percent_encode, search_term, parse_ticker_list
from brinkwatch.operators.joins import salted_join
from brinkwatch.schemas import INDICATOR_CODES
from brinkwatch.settings import DEFAULTS, Settings

NEWS_ENDPOINT = "https://news.example/rss/search"
MACRO_ENDPOINT = "https://macro.example/v2"

# Each membership fans out to a ticker's full history in the join, so a few thousand are enough for one task.
MEMBERSHIPS_PER_TASK = 2_000


def with_defaults(watchlists: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse each watchlist's tickers into a sorted ``members`` array and fill null settings with defaults."""
    defaults = {
        "country": settings.default_country,
        "start_date": settings.start_date,
        "news_lang": settings.news_lang,
        "news_region": settings.news_region,
    }
    setting_exprs = (
        f"coalesce({name}, {literal(default)}) AS {name}"
        for name, default in defaults.items()
    )
    return watchlists.selectExpr(
        "watchlist_id", f"{parse_ticker_list('tickers')} AS members", *setting_exprs
    )


def source_urls(
    watchlists: DataFrame,
    news_endpoint: str = NEWS_ENDPOINT,
    macro_endpoint: str = MACRO_ENDPOINT,
) -> DataFrame:
    """Return the distinct URLs to fetch, with the number of watchlists that require each one."""
    feed_url = (
        f"concat({literal(news_endpoint)}, '?q=', {percent_encode(search_term('member'))},"
        " '&hl=', news_lang, '&gl=', news_region, '&ceid=', news_region, ':', news_lang)"
    )
    indicator_urls = (
        f"concat({literal(macro_endpoint)}, '/country/', country, '/indicator/{code}?format=json&per_page=10000')"
        for code in INDICATOR_CODES.values()
    )
    feeds = f"transform(array_distinct(transform(members, member -> {feed_url})), url -> struct(url, 'news' AS source))"
    indicators = array(*(struct(url=url, source="'macro'") for url in indicator_urls))
    required_urls = watchlists.selectExpr(f"inline(concat({feeds}, {indicators}))")
    return required_urls.groupBy("url", "source").agg(
        F.expr("count(*) AS n_watchlists")
    )


def _join_member_days(
    watchlists: DataFrame, daily: DataFrame, memberships_per_task: int
) -> DataFrame:
    """Join watchlist members to their daily rows from ``start_date`` onward, salting tickers in many watchlists."""
    members = watchlists.selectExpr(
        "watchlist_id",
        "start_date",
        "size(members) AS n_members",
        "posexplode(members) AS (member_no, ticker)",
    )
    return salted_join(
        members, daily, ["ticker"], rows_per_task=memberships_per_task
    ).where("date >= start_date")


def pivot_member_prices(
    watchlists: DataFrame,
    prices: DataFrame,
    memberships_per_task: int = MEMBERSHIPS_PER_TASK,
) -> DataFrame:
    """Pivot prices into one array per watchlist and date, in member order, with nulls for missing prices."""
    gap = "entry.member_no - coalesce(get(priced, i - 1).member_no, -1) - 1"
    padded = f"flatten(transform(priced, (entry, i) -> array_append(array_repeat(double(NULL), {gap}), entry.price)))"
    trailing_nulls = "array_repeat(double(NULL), n_members - coalesce(try_element_at(priced, -1).member_no, -1) - 1)"
    non_null_prices = (
        "sort_array(collect_list(IF(price IS NULL, NULL, struct(member_no, price))))"
    )
    return (
        _join_member_days(watchlists, prices, memberships_per_task)
        .groupBy("watchlist_id", "date", "n_members")
        .agg(F.expr(f"{non_null_prices} AS priced"))
        .selectExpr(
            "watchlist_id",
            "date",
            f"concat({padded}, {trailing_nulls}) AS prices",
            "size(priced) AS n_priced",
        )
    )


def watchlist_risk(
    watchlists: DataFrame,
    scores: DataFrame,
    cutoff: float = DEFAULTS.cutoff,
    memberships_per_task: int = MEMBERSHIPS_PER_TASK,
) -> DataFrame:
    """Compute scored and flagged member counts, mean and max score, and the riskiest ticker per watchlist and date."""
    return (
        _join_member_days(
            watchlists,
            scores.selectExpr("ticker", "date", "score"),
            memberships_per_task,
        )
        .groupBy("watchlist_id", "date")
        .agg(
            *exprs(
                "count(*) AS n_scored",
                f"count_if(score >= {literal(cutoff)}) AS n_flagged",
                "avg(score) AS mean_score",
                "max(score) AS max_score",
                f"min(struct(-{nine_places('score')}, ticker)).ticker AS riskiest_ticker",
            )
        )
    )
