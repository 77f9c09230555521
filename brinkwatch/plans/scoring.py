"""Jobs that score issuers with a pretrained model from the landing zone and explain the scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brinkwatch.functions.sql import TICKER_WINDOW, literal
from brinkwatch.learning.model import load_model
from brinkwatch.operators import explanations, replay
from brinkwatch.operators.features import build_feature_rows
from brinkwatch.operators.prices import aggregate_per_day
from brinkwatch.plans.market import Market
from brinkwatch.runtime import COMPACT_PARQUET_OPTIONS, written
from brinkwatch.settings import DEFAULTS, Settings
from brinkwatch.sources.landed import LandingZone
from brinkwatch.sources.workspace import Workspace
from brinkwatch.stages import Run


def score_full_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute scores and explanations for every issuer and day, and publish the history and the latest snapshot."""
    run = Run(spark, data_dir, out_dir, settings, landed_model=settings.model_name)
    market = Market(spark, data_dir, settings)
    market.store_features(run.stored.features)
    run.execute("score")
    return run.stored.scores.read().drop("model_name")


def rescore_country(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    country: str | None = None,
    new_model: str = "candidate",
) -> DataFrame:
    """Rescore one country (default: ``settings.default_country``) with a new model, leaving other scores unchanged."""
    market = Market(spark, data_dir, settings)
    run = Run(spark, data_dir, out_dir, settings)
    model = load_model(market.landed.read("risk_models"), new_model)
    features = written(market.features, **COMPACT_PARQUET_OPTIONS)
    if not run.stored.scores.exists():
        run.publish_scores(features, market.model, settings.model_name)
    run.publish_scores(
        features.where(f"country = {literal(country or settings.default_country)}"),
        model,
        new_model,
    )
    return run.stored.scores.read().selectExpr(
        "ticker", "date", "price", "model_name", "score"
    )


def _most_quoted_ticker(market: Market) -> str:
    quote_counts = market.landed.read("daily_quotes").groupBy("ticker").count()
    top_issuer = (
        market.issuers.join(quote_counts, "ticker", "left")
        .orderBy(F.desc("count"), "ticker")
        .first()
    )
    return top_issuer.ticker if top_issuer else ""


def issuer_score_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    ticker: str | None = None,
) -> DataFrame:
    """Return one issuer's score history (default: the most quoted), populating the score table first if missing."""
    market = Market(spark, data_dir, settings)
    run = Run(spark, data_dir, out_dir, settings)
    if not run.stored.scores.exists():
        run.publish_scores(market.features, market.model, settings.model_name)
    history = run.stored.scores.lookup(
        "ticker", _most_quoted_ticker(market) if ticker is None else ticker
    )
    return history.selectExpr(
        "ticker",
        "date",
        f"row_number() OVER ({TICKER_WINDOW}) AS row_pos",
        "price",
        "score",
    )


def latest_explanations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store each issuer's latest score and its ten feature contributions as a CSV report."""
    latest_scores = explanations.latest_explanations(
        Market(spark, data_dir, settings).scores
    )
    return Workspace(spark, out_dir).explanations.store(latest_scores)


def rank_contributions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the feature contributions to each issuer's latest score, strongest first."""
    return explanations.ranked_contributions(
        explanations.latest_explanations(Market(spark, data_dir, settings).scores)
    )


def rank_coefficients(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store each pretrained model's coefficients on the original feature scale as a ranked CSV report."""
    ranked_coefficients = explanations.ranked_coefficients(
        LandingZone(spark, data_dir).read("risk_models")
    )
    return Workspace(spark, out_dir).coefficients.store(ranked_coefficients)


def feature_effects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise which features contribute most to scores by country and year."""
    return explanations.summarize_feature_effects(
        Market(spark, data_dir, settings).scores
    )


def score_change_causes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank issuers by recent score increase and attribute the change to price, macro and news features."""
    return explanations.rank_score_changes(Market(spark, data_dir, settings).scores)


def replay_month_end_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recompute month-end scores from point-in-time data and report the restatements caused by later pulls."""
    market = Market(spark, data_dir, settings)
    sources = market.issuers, market.annual_macro, market.headlines
    monthly_prices = replay.monthly_prices(
        market.landed.read("daily_quotes"), market.issuers, settings
    )
    prices = aggregate_per_day(monthly_prices, {"price": "max_by(price, known_from)"})
    final_scores = explanations.with_scores(
        build_feature_rows(prices, *sources, settings, n_tasks=market.n_tasks),
        market.model,
    )
    replayed_scores = replay.month_end_scores(
        monthly_prices, *sources, market.model, settings
    )
    return replay.compute_restatements(replayed_scores, final_scores, settings.cutoff)
