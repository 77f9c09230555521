"""Jobs that build and profile features and labels."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from brinkwatch.operators import diagnostics, labels, macro, prices
from brinkwatch.operators.joins import broadcast_if_small
from brinkwatch.plans.market import Market
from brinkwatch.schemas import FEATURE_ROWS, PRICE_FEATURES
from brinkwatch.settings import DEFAULTS, Settings
from brinkwatch.sources.indicators import map_indicator_codes, parse_responses
from brinkwatch.sources.landed import LandingZone
from brinkwatch.sources.workspace import Workspace
from brinkwatch.stages import Run


def filled_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forward-fill each issuer's prices over the shared calendar and report their staleness."""
    return Market(spark, data_dir, settings).filled.drop("session")


def stale_price_runs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find runs of forward-filled prices, which understate the volatility of halted or delisted issuers."""
    return prices.find_stale_runs(Market(spark, data_dir, settings).filled)


def price_factors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute returns, volatility, momentum and drawdown from quotes alone."""
    factors = Market(spark, data_dir, settings).factors
    return factors.selectExpr("date", "ticker", "price", *PRICE_FEATURES, "stale_rows")


def daily_macro(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Expand each country's annual GDP growth and inflation into daily rows over their effective date ranges."""
    annual = macro.annual_from_readings(
        LandingZone(spark, data_dir).read("macro_readings")
    )
    return macro.daily_macro(
        annual, settings.macro_lag_months, settings.macro_carry_years
    )


def point_in_time_macro(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return point-in-time macro values per issuer and date, using only data pulled before that date."""
    market = Market(spark, data_dir, settings)
    min_date, max_date = market.prices.selectExpr("min(date)", "max(date)").first()
    parsed = parse_responses(map_indicator_codes(market.landed.read("macro_responses")))
    as_of_values = macro.get_point_in_time_values(
        parsed, min_date or date.max, max_date or date.min
    )
    issuer_dates = market.filled.selectExpr("ticker", "date").join(
        market.issuers, "ticker"
    )
    return issuer_dates.join(
        broadcast_if_small(as_of_values), ["country", "date"], "left"
    ).selectExpr(
        "ticker", "date", "gdp_year", "gdp_growth", "inflation_year", "inflation"
    )


def macro_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revision history of each annual macro value, starting from its first pull."""
    return macro.find_revisions(
        parse_responses(
            map_indicator_codes(LandingZone(spark, data_dir).read("macro_responses"))
        )
    )


def build_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the ten price, macro and news features for every issuer and trading day."""
    return Workspace(spark, out_dir).features.store(
        Market(spark, data_dir, settings).features
    )


def features_without_sources(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the feature table once without the macro source and once without the news source."""
    without_macro = Market(
        spark, data_dir, settings, withheld=["macro_readings"]
    ).features
    without_news = Market(spark, data_dir, settings, withheld=["headlines"]).features
    return without_macro.selectExpr(
        "'macro' AS absent_source", *FEATURE_ROWS
    ).unionByName(without_news.selectExpr("'news' AS absent_source", *FEATURE_ROWS))


def create_labels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the feature table, then label each row based on its subsequent price decline."""
    market = Market(spark, data_dir, settings)
    run = Run(spark, data_dir, out_dir, settings)
    market.store_features(run.stored.features)
    run.create_labels()
    return run.stored.labeled.read()


def label_sensitivity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the yearly distress rate's sensitivity to the label horizon and price decline threshold."""
    return labels.label_sensitivity(Market(spark, data_dir, settings).factors)


def feature_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the rows excluded from training by missing macro or news features, per country and month."""
    return diagnostics.feature_coverage(Market(spark, data_dir, settings).labeled)


def feature_correlations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute pairwise correlations among the features and the forward return."""
    return diagnostics.pairwise_correlations(Market(spark, data_dir, settings).labeled)


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each feature's yearly quantiles in a single pass to monitor its distribution tails."""
    return diagnostics.yearly_quantiles(Market(spark, data_dir, settings).features)


def feature_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure feature drift in each holdout month relative to the training set."""
    return diagnostics.feature_drift(Market(spark, data_dir, settings).split())
