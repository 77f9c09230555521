"""Jobs that build train/test splits from the labelled data and fit models."""

from pyspark.sql import DataFrame, SparkSession

from brinkwatch.functions.sql import literal
from brinkwatch.learning import (
    calibration,
    challenger,
    experiments,
    logistic,
    promotion,
)
from brinkwatch.learning.model import Model
from brinkwatch.learning.moments import training_moments
from brinkwatch.operators import splits
from brinkwatch.operators.explanations import latest_explanations, with_scores
from brinkwatch.plans.market import Market
from brinkwatch.runtime import COMPACT_PARQUET_OPTIONS, create_local_dataframe, written
from brinkwatch.schemas import FEATURES
from brinkwatch.settings import DEFAULTS, Settings
from brinkwatch.sources.releases import ReleaseStore
from brinkwatch.sources.workspace import Workspace
from brinkwatch.stages import Run

RETRAINED = "retrained"

_MOMENTS_SCHEMA = {
    "feature": "string",
    "feature_pos": "int",
    "n_train": "bigint",
    "feature_mean": "double",
    "feature_scale": "double",
}


def chronological_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Number complete rows chronologically, assigning earlier rows to the training set and the rest to the test set."""
    return (
        Market(spark, data_dir, settings)
        .split()
        .rows.selectExpr("date", "ticker", "distress", "row_pos", "split")
    )


def embargoed_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split chronologically and embargo training rows whose label horizon overlaps the test period."""
    return splits.embargoed_split(
        Market(spark, data_dir, settings).labeled, settings.train_share
    )


def feature_moments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the training set mean and scale used to standardise each feature."""
    moments = training_moments(Market(spark, data_dir, settings).split().train)
    rows = [
        (
            feature,
            position,
            moments.n_rows,
            moments.means[feature],
            moments.scales[feature],
        )
        for position, feature in enumerate(FEATURES)
    ]
    return create_local_dataframe(
        spark, rows if moments.n_rows else [], _MOMENTS_SCHEMA
    )


def standardized_training_set(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Standardise both splits using the training moments and add balanced class weights to the training rows."""
    split = Market(spark, data_dir, settings).split()
    moments = training_moments(split.train)
    return (split.rows if split.n_train else split.train).selectExpr(
        "date",
        "ticker",
        "split",
        "distress",
        f"IF(split = 'train', {moments.class_weight()}, NULL) AS class_weight",
        *(f"{moments.standardized(feature)} AS z_{feature}" for feature in FEATURES),
    )


def fit_logistic(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a class-balanced, regularised logistic regression and return its model table."""
    return logistic.fit_logistic(
        Market(spark, data_dir, settings).training_split().train
    ).to_table(spark)


def train_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Train on the stored labelled table, store the model and its reports, and return the holdout metrics."""
    run = Run(spark, data_dir, out_dir, settings, model_dir=model_dir)
    run.stored.labeled.write(Market(spark, data_dir, settings).labeled)
    run.train_model()
    return run.stored.metrics.read()


def train_and_score(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train and store a model, score the full history with the stored model, and explain each issuer's latest score."""
    market = Market(spark, data_dir, settings)
    run = Run(spark, data_dir, out_dir, settings)
    market.store_features(run.stored.features)
    run.execute("labels")
    run.execute("train")
    return latest_explanations(run.stored.scores.read())


def walk_forward_validation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run walk-forward validation over five consecutive folds, training each model only on earlier data."""
    return experiments.walk_forward(
        Market(spark, data_dir, settings).split(), cutoff=settings.cutoff
    )


def tune_regularization(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Tune the regularisation strength, using the most recent training rows as a validation set."""
    return experiments.tune_penalty(Market(spark, data_dir, settings).training_split())


def source_ablation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run an ablation study by training with and without the macro and news features."""
    return experiments.ablate_sources(
        Market(spark, data_dir, settings).training_split(), cutoff=settings.cutoff
    )


def fit_country_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit and store a model for each country whose training data contains both classes."""
    models = experiments.country_models(
        Market(spark, data_dir, settings).labeled, settings.train_share
    )
    return Workspace(spark, out_dir).country_models.store(models)


def calibrate_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a non-decreasing calibration curve from the pretrained model's scores to training set distress rates."""
    market = Market(spark, data_dir, settings)
    return calibration.calibration_curve(
        with_scores(market.split().train, market.model)
    )


def nonlinear_challenger(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score the holdout set with a random forest to check for signal that the linear model misses."""
    return challenger.forest_scores(Market(spark, data_dir, settings).training_split())


def _upsert_model(models: DataFrame, name: str, model: Model) -> DataFrame:
    model_df = model.to_table(models.sparkSession).selectExpr(
        "*", f"{literal(name)} AS model_name"
    )
    return models.where(f"model_name != {literal(name)}").unionByName(model_df)


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Retrain, compare all models on the holdout set, and publish a release with the selected model.

    The incumbent is named by ``settings.model_name``. It is the currently serving model if ``out_dir`` has a
    release, and otherwise the pretrained model of that name from the landing zone.
    """
    market = Market(spark, data_dir, settings)
    releases = ReleaseStore(Workspace(spark, out_dir))
    labeled = written(market.labeled, **COMPACT_PARQUET_OPTIONS)
    serving_release = releases.serving()
    incumbent_name = settings.model_name
    split = logistic.training_split(labeled, settings.train_share)
    incumbent_model = (
        Model.from_rows(serving_release.model_rows().collect())
        if serving_release
        else market.model
    )
    models = _upsert_model(
        market.landed.read("risk_models"), RETRAINED, logistic.fit_logistic(split.train)
    )
    models = _upsert_model(models, incumbent_name, incumbent_model)

    observed_holdout = split.test.join(
        labeled.where("fwd_ret_30d IS NULL"), ["ticker", "date"], "anti"
    )
    comparison = promotion.compare_models(observed_holdout, models, incumbent_name)
    selected_name = comparison.where("serving").first().model_name
    if selected_name != incumbent_name:
        fallback = models.where(f"model_name = {literal(incumbent_name)}")
    else:
        fallback = (
            serving_release.stored.fallback_model.read_optional()
            if serving_release
            else None
        )
    return releases.publish(
        labeled, models, selected_name, fallback, comparison
    ).stored.comparison.read()
