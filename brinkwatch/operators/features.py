"""Build the feature table: price factors, macro indicators and news sentiment per issuer and trading day."""

import logging

from pyspark.sql import DataFrame

from brinkwatch.functions.sql import is_in, literal
from brinkwatch.operators.macro import with_macro
from brinkwatch.operators.news import daily_sentiment
from brinkwatch.operators.prices import fill_prices, price_factors
from brinkwatch.schemas import FEATURE_ROWS, MACRO_FEATURES
from brinkwatch.settings import DEFAULTS, Settings

log = logging.getLogger(__name__)

_MISSING_MACRO_DEFAULTS = dict.fromkeys(MACRO_FEATURES, "double(NULL)")
_MISSING_NEWS_DEFAULTS = {
    "news_sent_mean": "double(NULL)",
    "news_sent_count": "0L",
    "news_sent_neg_rate": "double(NULL)",
}


def select_configured_issuers(
    issuers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter issuers to the configured tickers and fill missing countries and sectors with defaults."""
    if settings.tickers is not None:
        issuers = issuers.where(is_in("ticker", map(literal, settings.tickers)))
    return issuers.selectExpr(
        "ticker",
        f"coalesce(country, {literal(settings.default_country)}) AS country",
        "coalesce(sector, 'unknown') AS sector",
    )


def build_feature_rows(
    prices: DataFrame,
    issuers: DataFrame,
    annual_macro: DataFrame | None,
    news: DataFrame | None,
    settings: Settings = DEFAULTS,
    calendar: DataFrame | None = None,
    n_tasks: int | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Build the ten features plus the price and issuer ``country``, partitioned by ticker and sorted by date.

    Days with no match in a source get nulls. If a source is ``None``, its columns are still present and all null,
    except for the news count, which is 0. ``calendar`` is required when ``prices`` is a subset of the price table.
    ``n_tasks`` sets the number of partitions, and ``in_place`` means ``prices`` is already partitioned that way.
    """
    daily_news = None if news is None else daily_sentiment(news)
    return build_features_from_daily(
        prices, issuers, annual_macro, daily_news, settings, calendar, n_tasks, in_place
    )


def build_features_from_daily(
    prices: DataFrame,
    issuers: DataFrame,
    annual_macro: DataFrame | None,
    daily_news: DataFrame | None,
    settings: Settings = DEFAULTS,
    calendar: DataFrame | None = None,
    n_tasks: int | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Like ``build_feature_rows``, but for news that is already aggregated to daily features."""
    factors = price_factors(
        fill_prices(
            prices, calendar, facts=daily_news, n_tasks=n_tasks, in_place=in_place
        )
    )
    factors_with_country = factors.join(
        issuers.selectExpr("ticker", "country"), "ticker", "left"
    )
    return complete_features(factors_with_country, annual_macro, settings)


def complete_features(
    factors: DataFrame, annual_macro: DataFrame | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join macro indicators to price factors by ``country``, and add default columns for any missing source."""
    default_exprs = {}
    if not _MISSING_NEWS_DEFAULTS.keys() <= set(factors.columns):
        log.warning("Building features without news")
        default_exprs |= _MISSING_NEWS_DEFAULTS
    if annual_macro is None:
        log.warning("Building features without macro figures")
        default_exprs |= _MISSING_MACRO_DEFAULTS
    else:
        factors = with_macro(
            factors, annual_macro, settings.macro_lag_months, settings.macro_carry_years
        )
    return factors.selectExpr(
        *(
            f"{default_exprs.get(column, column)} AS {column}"
            for column in FEATURE_ROWS
        ),
        "country",
    )
