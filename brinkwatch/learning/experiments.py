"""Multi-model experiments: walk-forward validation, regularization tuning, per-country models and source ablation."""

from collections.abc import Mapping, Sequence
from math import hypot

from pyspark.sql import DataFrame

from brinkwatch.functions.sql import array, is_in, struct
from brinkwatch.learning.families import (
    DEFAULT_VARIANT,
    Variant,
    fit_groups,
    fit_variants,
)
from brinkwatch.learning.model import Model
from brinkwatch.operators.metrics import classification_metrics
from brinkwatch.operators.ranking import number_within
from brinkwatch.operators.splits import Split, is_complete, compute_split_index
from brinkwatch.runtime import create_local_dataframe
from brinkwatch.schemas import (
    FEATURES,
    MACRO_FEATURES,
    MODEL,
    NEWS_FEATURES,
    PRICE_FEATURES,
)
from brinkwatch.settings import DEFAULTS

FEATURE_SETS = {
    "price": PRICE_FEATURES,
    "price_macro": PRICE_FEATURES + MACRO_FEATURES,
    "price_news": PRICE_FEATURES + NEWS_FEATURES,
    "all": FEATURES,
}

_TUNING_SCHEMA = {
    "log10_c": "int",
    "n_fit": "bigint",
    "n_valid": "bigint",
    "weight_norm": "double",
    "brier": "double",
    "auc": "double",
    "is_best": "boolean",
}


def _evaluate_models(
    df: DataFrame, models: Sequence[Model], cutoff: float
) -> DataFrame:
    """Compute classification metrics for each model on the same rows, keyed by ``model_no``."""
    scores = array(*(model.score() for model in models))
    scored_df = df.selectExpr("distress", f"posexplode({scores}) AS (model_no, score)")
    return classification_metrics(scored_df, ["model_no"], cutoff=cutoff)


def walk_forward(
    split: Split, n_folds: int = 5, cutoff: float = DEFAULTS.cutoff
) -> DataFrame:
    """Run walk-forward validation on the last ``n_folds`` equal-sized folds, training each on all earlier rows.

    A fold whose training set is missing a class reports its counts with null metrics.
    """
    n_rows = split.n_train + split.n_test
    fold_size = n_rows // (n_folds + 1)
    n_train = f"({n_rows}L - ({n_folds + 1} - fold) * {fold_size}L)"
    folds_df = split.rows.selectExpr("*", f"explode(sequence(1, {n_folds})) AS fold")
    models = {
        fit.group: fit.models.get(DEFAULT_VARIANT)
        for fit in fit_groups(folds_df.where(f"row_pos <= {n_train}"), "fold")
    }
    fitted_models = {fold: model for fold, model in models.items() if model}

    when_clauses = "".join(
        f"WHEN {fold} THEN {model.score()} " for fold, model in fitted_models.items()
    )
    scored_df = folds_df.where(
        f"row_pos - {n_train} BETWEEN 1 AND {fold_size}"
    ).selectExpr(
        "fold",
        "date",
        "distress",
        (
            f"CASE fold {when_clauses} ELSE 0D END AS score"
            if fitted_models
            else "0D AS score"
        ),
    )
    is_fitted = is_in("fold", fitted_models)
    return classification_metrics(
        scored_df, ["fold"], cutoff=cutoff, span="date"
    ).selectExpr(
        "fold",
        f"{n_train} AS n_train",
        "n_rows AS n_test",
        "n_distress AS n_test_distress",
        "span_start AS test_start",
        "span_end AS test_end",
        f"IF({is_fitted}, auc, NULL) AS auc",
        f"IF({is_fitted}, f1, NULL) AS f1",
    )


def tune_penalty(
    split: Split,
    log10_cs: Sequence[int] = range(-4, 2),
    fit_share: float = DEFAULTS.train_share,
) -> DataFrame:
    """Fit each L2 penalty on the earlier training rows and validate on the later ones, without using the holdout set.

    ``is_best`` marks the highest AUC, with ties broken by the strongest penalty.
    """
    n_fit = compute_split_index(split.n_train, fit_share)
    variants = [Variant(c=10.0**exponent) for exponent in log10_cs]
    fitted_models = fit_variants(split.train.where(f"row_pos <= {n_fit}"), variants)
    models = [fitted_models[variant] for variant in variants]
    results = _evaluate_models(
        split.train.where(f"row_pos > {n_fit}"), models, DEFAULTS.cutoff
    ).collect()
    best = max(
        results,
        key=lambda row: (-1 if row.auc is None else row.auc, -log10_cs[row.model_no]),
    )
    rows = [
        (
            log10_cs[row.model_no],
            n_fit,
            row.n_rows,
            hypot(*models[row.model_no].weights.values()),
            row.brier,
            row.auc,
            row is best,
        )
        for row in results
    ]
    return create_local_dataframe(split.rows.sparkSession, sorted(rows), _TUNING_SCHEMA)


def ablate_sources(
    split: Split,
    feature_sets: Mapping[str, tuple[str, ...]] = FEATURE_SETS,
    cutoff: float = DEFAULTS.cutoff,
) -> DataFrame:
    """Fit one model per feature set on the same train/test split and report its holdout AUC and F1."""
    variants = [Variant(features) for features in feature_sets.values()]
    fitted_models = fit_variants(split.train, variants)
    metadata = array(
        *(
            struct(name=f"'{name}'", size=len(features))
            for name, features in feature_sets.items()
        )
    )
    return _evaluate_models(
        split.test, [fitted_models[variant] for variant in variants], cutoff
    ).selectExpr(
        f"{metadata}[model_no].name AS feature_set",
        f"{metadata}[model_no].size AS n_features",
        f"{split.n_train}L AS n_train",
        "n_rows AS n_test",
        "auc",
        "f1",
    )


def country_models(
    labeled_df: DataFrame, train_share: float = DEFAULTS.train_share
) -> DataFrame:
    """Fit one model per ``country`` on the earliest ``train_share`` of its complete rows and return a model table."""
    complete_df = labeled_df.where(is_complete()).selectExpr(
        "country", "date", "ticker", "distress", *FEATURES
    )
    train_df = number_within(complete_df, ["country"], ["date", "ticker"]).where(
        f"rank <= {train_share}BD * group_size"
    )
    rows = [
        (fit.group, fit.moments.n_rows, *row)
        for fit in fit_groups(train_df, "country")
        for model in fit.models.values()
        for row in model.to_rows()
    ]
    return create_local_dataframe(
        labeled_df.sparkSession,
        rows,
        {"country": "string", "n_train": "bigint", **MODEL},
    )
