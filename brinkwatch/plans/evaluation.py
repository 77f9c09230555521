"""Jobs that evaluate the models in the landing zone against known outcomes."""

from pyspark.sql import DataFrame, SparkSession

from brinkwatch.learning.logistic import holdout_report, score_holdout
from brinkwatch.learning.model import iter_model_batches
from brinkwatch.operators import backtests, metrics
from brinkwatch.plans.market import Market
from brinkwatch.settings import DEFAULTS, Settings
from brinkwatch.sources.workspace import Workspace
from brinkwatch.stages import Run


def holdout_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each holdout row's true label with the landed model's score and prediction."""
    market = Market(spark, data_dir, settings)
    run = Run(spark, data_dir, out_dir, settings)
    run.write_holdout(market.split(), market.model)
    return run.stored.holdout_scores.read()


def holdout_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the landed model's exact holdout AUC, F1, precision, recall and accuracy as JSON."""
    market = Market(spark, data_dir, settings)
    split = market.split()
    report = holdout_report(
        score_holdout(split.test, market.model), split.n_train, settings.cutoff
    )
    return Workspace(spark, out_dir).metrics.store(report)


def holdout_threshold_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare false negatives and false positives across score thresholds in 1% steps."""
    market = Market(spark, data_dir, settings)
    return metrics.threshold_sweep(score_holdout(market.split().test, market.model))


def monthly_model_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly evaluation metrics for all landed models."""
    market = Market(spark, data_dir, settings)
    return backtests.compute_monthly_metrics(
        market.labeled,
        iter_model_batches(market.landed.read("risk_models")),
        settings.cutoff,
    )


def approx_country_auc(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate AUC over the full history, per country and overall, without sorting the scores."""
    return metrics.binned_country_auc(
        Market(spark, data_dir, settings).scores.where(backtests.OUTCOME_KNOWN)
    )


def score_decile_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest, per year, whether issuers in riskier daily score deciles had higher subsequent distress rates."""
    return backtests.decile_backtest(Market(spark, data_dir, settings).scores)


def distress_early_warning(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each distress episode with the score's early-warning lead time."""
    return backtests.find_distress_episodes(
        Market(spark, data_dir, settings).scores, cutoff=settings.cutoff
    )
