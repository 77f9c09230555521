"""Monitoring jobs that report issuer risk, group-level risk and peer correlations for analysts."""

from pyspark.sql import DataFrame, SparkSession

from brinkwatch.learning import clusters
from brinkwatch.learning.logistic import holdout_report, score_holdout
from brinkwatch.operators import monitoring, peers, stress, ties, watchlists
from brinkwatch.operators.explanations import latest_explanations
from brinkwatch.operators.splits import chronological_split
from brinkwatch.plans.market import Market
from brinkwatch.runtime import COMPACT_PARQUET_OPTIONS, written
from brinkwatch.settings import DEFAULTS, Settings
from brinkwatch.sources.workspace import Workspace
from brinkwatch.stages import Run


def analyst_overview(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Summarise each issuer's stored scores and news together with the stored model metrics.

    If the output directory has no scores yet, the pretrained model's scores and metrics are written first.
    """
    market = Market(spark, data_dir, settings)
    run = Run(spark, data_dir, out_dir, settings)
    workspace = run.stored
    if not workspace.scores.exists():
        labeled = written(market.labeled, **COMPACT_PARQUET_OPTIONS)
        split = chronological_split(labeled, settings.train_share)
        workspace.metrics.write(
            holdout_report(
                score_holdout(split.test, market.model), split.n_train, settings.cutoff
            )
        )
        run.publish_scores(labeled, market.model, settings.model_name)
    ingested_news = workspace.news.read_optional()
    news = market.headlines if ingested_news is None else ingested_news
    return monitoring.analyst_overview(
        market.issuers, workspace.scores.read(), news, workspace.metrics.read_optional()
    )


def deepest_drawdowns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank issuers by drawdown from their recent peak as of the latest date."""
    return monitoring.rank_latest_drawdowns(Market(spark, data_dir, settings).factors)


def riskiest_issuers_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, k: int = 10
) -> DataFrame:
    """List the top ``k`` issuers by score per country and day, with each issuer's previous-day rank."""
    return monitoring.riskiest_per_day(Market(spark, data_dir, settings).scores, k)


def score_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Generate an alert each time a score rises to or above the cut-off, with its cause and the date it cleared."""
    return monitoring.score_alerts(
        Market(spark, data_dir, settings).scores, settings.cutoff
    )


def watchlist_risk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the daily mean and maximum score for each watchlist."""
    market = Market(spark, data_dir, settings)
    return watchlists.watchlist_risk(market.watchlists, market.scores, settings.cutoff)


def risk_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate month-end scores by sector, by country and overall, with exact medians."""
    market = Market(spark, data_dir, settings)
    return monitoring.risk_rollup(
        market.scores.drop("country"), market.issuers, settings.cutoff
    )


def score_band_migration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the month-to-month transition matrix between five risk bands."""
    return monitoring.band_migration(Market(spark, data_dir, settings).scores)


def approx_return_peers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find issuers with highly correlated daily returns, which indicate shared risk."""
    return peers.find_correlated_peers(Market(spark, data_dir, settings).filled)


def news_contagion_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Blend each issuer's latest score with the scores of issuers co-mentioned in the news."""
    market = Market(spark, data_dir, settings)
    return ties.propagate_scores(
        latest_explanations(market.scores), market.landed.read("headlines")
    )


def issuer_risk_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, k: int = 5
) -> DataFrame:
    """Cluster issuers into peer groups by their typical return, volatility and drawdown."""
    return clusters.risk_clusters(Market(spark, data_dir, settings).factors, k)


def stress_test_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store issuer scores under each historical monthly scenario, and count flagged issuers by country and sector."""
    market = Market(spark, data_dir, settings)
    stressed_scores = stress.stressed_scores(
        market.features, market.issuers, market.model
    )
    return stress.stress_summary(
        Workspace(spark, out_dir).stressed_scores.store(stressed_scores),
        settings.cutoff,
    )
