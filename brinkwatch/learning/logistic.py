"""Training and holdout evaluation of the logistic regression distress model."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions.sql import array, exprs, literal
from brinkwatch.learning.model import Model
from brinkwatch.learning.moments import (
    Moments,
    NotConvergedError,
    UntrainableError,
    find_all_null_features,
    training_moments,
)
from brinkwatch.operators.metrics import classification_metrics
from brinkwatch.operators.splits import Split, chronological_split
from brinkwatch.schemas import FEATURES, QUALITY_METRICS
from brinkwatch.settings import DEFAULTS

MAX_ITERATIONS = 1000

_TOLERANCE = 1e-9

# Maximum absolute gradient of the objective, per training row, for a fit to count as converged.
_GRADIENT_TOLERANCE = 1e-5


def training_split(
    labeled_df: DataFrame,
    train_share: float = DEFAULTS.train_share,
    features: Sequence[str] = FEATURES,
) -> Split:
    """Split chronologically. If the training set is empty, raise ``UntrainableError`` listing the all-null features."""
    split = chronological_split(labeled_df, train_share, features)
    if not split.n_train:
        null_features = (
            ", ".join(find_all_null_features(labeled_df, features)) or "none"
        )
        raise UntrainableError(
            f"There are no training rows with all features; null on every row: {null_features}"
        )
    return split


def _max_abs_gradient(
    train_df: DataFrame, moments: Moments, model: Model, c: float
) -> float:
    residuals_df = train_df.selectExpr(
        "*", f"{moments.class_weight()} * ({model.score()} - distress) AS _error"
    )
    gradient_exprs = (
        f"avg(_error * {moments.standardized(feature)}) + {literal(model.weights[feature] / (c * moments.n_rows))}"
        for feature in moments.varying
    )
    return max(
        map(abs, residuals_df.selectExpr("avg(_error)", *gradient_exprs).first())
    )


def fit_logistic(
    train_df: DataFrame,
    features: Sequence[str] = FEATURES,
    c: float = 1.0,
    max_iterations: int = MAX_ITERATIONS,
) -> Model:
    """Fit a logistic regression minimizing ``||w||^2 / 2 + c * balanced_log_loss``, with an unpenalized intercept.

    MLlib averages the loss over the total class weight, which equals the row count, so ``regParam`` is ``1 / (c n)``.
    Features are standardized here because MLlib would use the sample standard deviation. Constant features get
    weight 0. MLlib returns its last iterate even if it has not converged, so the final gradient is checked.
    """
    moments = training_moments(train_df, features).require_both_classes()
    weights = dict.fromkeys(features, 0.0)
    intercept = 0.0
    if moments.varying:
        input_df = train_df.select(
            array_to_vector(
                F.expr(array(*map(moments.standardized, moments.varying)))
            ).alias("features"),
            *exprs("distress AS label", f"{moments.class_weight()} AS class_weight"),
        )
        lr_model = LogisticRegression(
            weightCol="class_weight",
            regParam=1 / (c * moments.n_rows),
            standardization=False,
            maxIter=max_iterations,
            tol=_TOLERANCE,
        ).fit(input_df)
        weights.update(zip(moments.varying, lr_model.coefficients.toArray().tolist()))
        intercept = lr_model.intercept
    model = Model(moments.means, moments.scales, weights, intercept)
    if (
        not (max_grad := _max_abs_gradient(train_df, moments, model, c))
        <= _GRADIENT_TOLERANCE
    ):
        raise NotConvergedError(
            f"The fit stopped at a slope of {max_grad:.1e}, with up to {max_iterations} iterations"
        )
    return model


def score_holdout(
    test_df: DataFrame, model: Model, cutoff: float = DEFAULTS.cutoff
) -> DataFrame:
    """Return each row's true label, score and predicted class. Scores at or above ``cutoff`` predict distress."""
    scored_df = test_df.selectExpr(
        "date", "ticker", "distress AS y_true", f"{model.score()} AS score"
    )
    return scored_df.selectExpr("*", f"int(score >= {literal(cutoff)}) AS pred")


def holdout_report(
    holdout_df: DataFrame, n_train: int, cutoff: float = DEFAULTS.cutoff
) -> DataFrame:
    """Return a single row with the holdout metrics and the training and test set sizes."""
    metrics_df = classification_metrics(holdout_df, label="y_true", cutoff=cutoff)
    return metrics_df.selectExpr(
        *QUALITY_METRICS, f"{n_train}L AS n_train", "n_rows AS n_test"
    )
