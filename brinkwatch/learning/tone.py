"""Headline sentiment (tone) prediction, trained on headlines that already have a sentiment score."""

from datetime import UTC, datetime

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from brinkwatch.functions.sql import literal
from brinkwatch.functions.text import tokens
from brinkwatch.learning.logistic import MAX_ITERATIONS
from brinkwatch.learning.moments import NotConvergedError
from brinkwatch.operators.news import FINITE_SENTIMENT
from brinkwatch.runtime import checkpointed

TRAIN_CUTOFF = datetime(2020, 7, 1, tzinfo=UTC)
N_HASH_FEATURES = 2**17


def predict_tone(
    headlines: DataFrame,
    train_cutoff: datetime = TRAIN_CUTOFF,
    n_features: int = N_HASH_FEATURES,
    l2_penalty: float = 3.0,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train on the scored headlines published before ``train_cutoff`` and predict sentiment for the rest.

    The model is a ridge regression on hashed unigrams and bigrams; bigrams capture negation and intensifiers.
    Raises ``NotConvergedError`` if the fit reaches ``max_iterations``. Terms that collide in one of the ``n_features``
    hash buckets share a weight, so use more buckets for a large vocabulary.
    """
    is_training = f"coalesce(published_utc < {literal(train_cutoff)} AND {FINITE_SENTIMENT} IS NOT NULL, false)"
    bigrams_expr = "array_compact(transform(words, (word, i) -> concat(word, ' ', get(words, i + 1))))"
    terms = (
        headlines.selectExpr(
            "headline_id",
            "title",
            f"{FINITE_SENTIMENT} AS sentiment",
            f"{is_training} AS is_training",
        )
        .distinct()
        .selectExpr("* EXCEPT (title)", f"{tokens('lower(title)')} AS words")
        .selectExpr("* EXCEPT (words)", f"concat(words, {bigrams_expr}) AS terms")
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=n_features, binary=True
    )
    hashed = checkpointed(hashing_tf.transform(terms).drop("terms"))
    train_df = hashed.where("is_training")
    inference_df = hashed.where("NOT is_training")

    n_train, label_mean, label_stddev = train_df.selectExpr(
        "count(*)", "avg(sentiment)", "stddev_pop(sentiment)"
    ).first()
    if label_stddev:
        # MLlib divides the penalty by the label's standard deviation and the loss by the row count.
        estimator = LinearRegression(
            labelCol="sentiment",
            regParam=l2_penalty * label_stddev / n_train,
            standardization=False,
            tol=1e-3,
        )
        model = estimator.setMaxIter(max_iterations).fit(train_df)
        if model.summary.totalIterations >= max_iterations:
            raise NotConvergedError(
                f"The tone model had not converged after {max_iterations} iterations"
            )
        predictions = model.transform(inference_df)
    else:
        predictions = inference_df.selectExpr(
            "*", f"{literal(label_mean or 0.0)} AS prediction"
        )
    return predictions.selectExpr(
        "headline_id", "sentiment", "greatest(-1D, least(1D, prediction)) AS predicted"
    )
