"""Jobs that ingest, validate and export landing zone data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brinkwatch.operators import merge, news, quality, watchlists
from brinkwatch.plans.market import Market
from brinkwatch.runtime import checkpointed
from brinkwatch.settings import DEFAULTS, Settings
from brinkwatch.sources import feeds, salvage, sheets
from brinkwatch.sources.landed import LandingZone
from brinkwatch.sources.workspace import Workspace
from brinkwatch.stages import Run


def ingest_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store the most recently pulled adjusted close for each configured issuer and trading day."""
    run = Run(spark, data_dir, out_dir, settings)
    run.ingest_prices()
    return run.stored.prices.read()


def ingest_macro(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store each country's annual growth and inflation from its latest valid responses."""
    run = Run(spark, data_dir, out_dir)
    run.ingest_macro()
    return run.stored.macro.read()


def ingest_news(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store recent, timestamped headlines from all feed responses with their sentiment scores."""
    run = Run(spark, data_dir, out_dir, settings)
    run.ingest_news()
    return run.stored.news.read()


def ingest_all_sources(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest prices, macro indicators and news, tolerating a missing source, and summarise the three tables."""
    run = Run(spark, data_dir, out_dir, settings)
    run.execute("ingest")
    return run.ingest_summary()


def source_urls(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the distinct feed and indicator URLs required by the watchlists, so that each is fetched once."""
    return watchlists.source_urls(Market(spark, data_dir, settings).watchlists)


def feed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the well-formed RSS responses into entries with UTC publication times."""
    return feeds.feed_entries(LandingZone(spark, data_dir).read("feed_responses"))


def salvage_malformed_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover entries from the truncated, malformed, Atom and RDF responses that ingestion skips."""
    return salvage.salvage_entries(LandingZone(spark, data_dir).read("feed_responses"))


def unpivot_price_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot cached price files from wide to long format and fill missing values."""
    return sheets.unpivot_sheets(LandingZone(spark, data_dir).read("price_sheets"))


def price_sheet_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare cached price files with current prices to detect drift."""
    cached_prices = checkpointed(
        sheets.unpivot_sheets(
            LandingZone(spark, data_dir).read("price_sheets"), fill=False
        )
    )
    return quality.sheet_drift(cached_prices, Market(spark, data_dir, settings).prices)


def export_watchlist_sheets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export a wide-format price sheet for each watchlist and return its rows as arrays."""
    market = Market(spark, data_dir, settings)
    pivoted_prices = checkpointed(
        watchlists.pivot_member_prices(market.watchlists, market.prices)
    )
    Workspace(spark, out_dir).watchlist_sheets.write(
        sheets.build_sheet_csv(pivoted_prices, market.watchlists, "watchlist_id")
    )
    return pivoted_prices


def news_csv_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the headline archive as CSV and read it back, preserving text and timestamps."""
    news_df = news.news_from_archive(LandingZone(spark, data_dir).read("headlines"))
    return Workspace(spark, out_dir).news_export.store(news_df)


def validate_quotes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store valid and quarantined quotes separately, and count validation outcomes per ticker."""
    market = Market(spark, data_dir, settings)
    validation_results = quality.judge_quotes(
        market.landed.read("daily_quotes"), market.issuers, settings.start_date
    )
    return quality.summarize_verdicts(
        Workspace(spark, out_dir).judged_quotes.store(validation_results)
    )


def calendar_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count tickers per trading date to detect spurious dates that shift the lags of all tickers."""
    return quality.session_coverage(Market(spark, data_dir, settings).prices)


def source_health(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count daily feed and indicator pulls by outcome to identify source failures."""
    landing_zone = LandingZone(spark, data_dir)
    return quality.source_health(
        landing_zone.read("feed_responses"),
        landing_zone.read("macro_responses"),
        settings.feed_limit,
    )


def keyed_merge(spark: SparkSession, data_dir: str, how: str = "outer") -> DataFrame:
    """Join headline counts per issuer to watchlist counts per news language, using country as the join key."""
    landing_zone = LandingZone(spark, data_dir)
    headline_counts = landing_zone.read("headlines").groupBy("ticker").count()
    issuer_coverage = landing_zone.read("issuers").join(
        headline_counts, "ticker", "left"
    )
    watchlist_counts = (
        landing_zone.read("watchlists")
        .groupBy("country", "news_lang")
        .agg(F.expr("count(*) AS n"))
    )
    issuer_coverage = issuer_coverage.selectExpr(
        "country", "ticker", "coalesce(count, 0) AS n"
    )
    return merge.keyed_merge(
        issuer_coverage, watchlist_counts, "country", how, rank="key_rank"
    )
