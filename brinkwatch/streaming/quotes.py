"""Streaming jobs that maintain the price and score tables from quote pulls.

The stored price table is the only state. Pulls are merged into it using max and min aggregates,
so the merge is order-independent and idempotent.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from brinkwatch.functions.sql import literal
from brinkwatch.operators.explanations import with_scores
from brinkwatch.operators.features import build_features_from_daily
from brinkwatch.operators.news import daily_sentiment
from brinkwatch.operators.prices import (
    FACTOR_LOOKBACK_ROWS,
    normalize_quotes,
    filter_to_universe,
    get_latest_pulls,
    prices_since,
)
from brinkwatch.operators.ranking import get_latest_rows
from brinkwatch.plans.market import Market
from brinkwatch.plans.upkeep import merge_latest, merge_pulls
from brinkwatch.runtime import checkpointed, create_local_dataframe
from brinkwatch.schemas import DAILY_NEWS, LIVE_PRICES
from brinkwatch.settings import DEFAULTS, Settings
from brinkwatch.sources.landed import LandingZone
from brinkwatch.sources.workspace import Workspace
from brinkwatch.streaming.runner import run_stream

_OUTPUT_COLUMNS = ("price", "ret_7d", "ret_30d", "vol_30d", "mdd_90d", "score")
_LATEST_SCORES_SCHEMA = {
    "ticker": "string",
    "date": "date",
    **dict.fromkeys(_OUTPUT_COLUMNS, "double"),
    "n_sessions": "int",
}
_CALENDAR_SCHEMA = {"session": "int", "date": "date", "n_sessions": "int"}


def _select_lookback_prices(prices: DataFrame, recent: date) -> DataFrame:
    """Return the prices needed to compute each ticker's latest feature row.

    That row falls on the last date and looks back to ``recent``, unless it was dropped because of a zero divisor.
    Only tickers that have had a non-positive price therefore need their full history.
    """
    zero_price_tickers = (
        prices.where("price <= 0").selectExpr("ticker", "true AS had_zero").distinct()
    )
    return prices_since(
        prices.join(zero_price_tickers, "ticker", "left"),
        f"IF(had_zero, date, {literal(recent)})",
    )


def stream_latest_quotes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the latest pull per ticker and date, handling late and out-of-order pulls."""
    workspace = Workspace(spark, out_dir)
    table = workspace.by_day("live/prices", LIVE_PRICES, ["ticker", "date"])
    pulls = normalize_quotes(LandingZone(spark, data_dir).stream("daily_quotes"))
    run_stream(
        pulls,
        workspace,
        "latest_quotes",
        lambda batch, _: merge_pulls(table, batch),
        every,
    )
    return table.read_or_empty()


def stream_latest_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each issuer's latest factors and score as quotes arrive.

    A micro-batch reads and rescores only the tickers it contains. If it adds a date to the trading calendar, every
    ticker's lags shift, so all are rescored. Each stored row records the calendar length, so a retried batch makes
    the same decision. The other tables and the dates of the stored prices are read once, when the stream starts.
    """
    market = Market(spark, data_dir, settings)
    workspace = Workspace(spark, out_dir)
    price_table = workspace.by_ticker(
        "live/issuer_prices", LIVE_PRICES, ["ticker", "date"]
    )
    news_table = workspace.by_ticker("live/issuer_news", DAILY_NEWS, ["ticker", "date"])
    score_table = workspace.by_ticker(
        "live/latest_scores", _LATEST_SCORES_SCHEMA, ["ticker"]
    )
    if market.headlines is not None:
        news_table.write(daily_sentiment(market.headlines))

    def collect_trading_dates(prices: DataFrame) -> set[date]:
        return set(
            filter_to_universe(prices, market.issuers, settings.start_date)
            .selectExpr("collect_set(date)")
            .first()[0]
        )

    trading_dates = collect_trading_dates(price_table.read_or_empty())

    def update_scores(batch: DataFrame, _: int) -> None:
        pulls = checkpointed(get_latest_pulls(batch))
        merge_latest(price_table, pulls)
        trading_dates.update(collect_trading_dates(pulls))
        if not (sessions := sorted(trading_dates)):
            return
        calendar = create_local_dataframe(
            spark,
            [(*session, len(sessions)) for session in enumerate(sessions)],
            _CALENDAR_SCHEMA,
        )
        stale_tickers = market.issuers.select("ticker")
        if (
            not score_table.read_or_empty()
            .where(f"n_sessions = {len(sessions)}")
            .isEmpty()
        ):
            stale_tickers = checkpointed(
                pulls.select("ticker").distinct().join(stale_tickers, "ticker", "semi")
            )

        prices = price_table.matching(stale_tickers).where(
            f"date >= {literal(settings.start_date)}"
        )
        lookback_prices = _select_lookback_prices(
            prices, recent=sessions[-1 - FACTOR_LOOKBACK_ROWS :][0]
        )
        news = None if market.headlines is None else news_table.matching(stale_tickers)
        features = build_features_from_daily(
            lookback_prices,
            market.issuers,
            market.annual_macro,
            news,
            settings,
            calendar,
        )
        latest_scores = get_latest_rows(
            with_scores(features, market.model), ["ticker"], _OUTPUT_COLUMNS
        )
        score_table.upsert(
            latest_scores.selectExpr("*", f"{len(sessions)} AS n_sessions"),
            removed=stale_tickers,
        )

    run_stream(
        normalize_quotes(market.landed.stream("daily_quotes")),
        workspace,
        "issuer_scores",
        update_scores,
        every,
    )
    return score_table.read_or_empty().drop("n_sessions")
