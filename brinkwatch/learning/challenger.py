"""Non-linear challenger model to benchmark against the logistic regression."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions.sql import array, exprs
from brinkwatch.learning.moments import training_moments
from brinkwatch.operators.splits import Split
from brinkwatch.runtime import checkpointed
from brinkwatch.schemas import FEATURES

_ROWS_PER_TASK = 1_000_000
_MIN_TASKS = 8


def forest_scores(
    split: Split,
    n_trees: int = 30,
    depth: int = 6,
    leaf_share: float = 0.005,
    seed: int = 7,
) -> DataFrame:
    """Score the holdout set with a class-balanced random forest, which can capture thresholds and interactions.

    Each leaf must hold at least ``leaf_share`` of the training weight. This keeps trees from overfitting to
    individual countries and years through the macro features.
    """
    moments = training_moments(split.train).require_both_classes()
    features = array_to_vector(F.expr(array(*FEATURES))).alias("features")
    # The forest samples per partition, so partition and sort deterministically to make the fit reproducible.
    n_partitions = max(_MIN_TASKS, split.n_train // _ROWS_PER_TASK)
    train_df = split.train.repartition(n_partitions, "row_pos").sortWithinPartitions(
        "row_pos"
    )
    model = RandomForestClassifier(
        labelCol="distress",
        weightCol="class_weight",
        numTrees=n_trees,
        maxDepth=depth,
        minWeightFractionPerNode=leaf_share,
        seed=seed,
    ).fit(
        checkpointed(
            train_df.select(
                features,
                *exprs("distress", f"{moments.class_weight()} AS class_weight"),
            )
        )
    )
    scored_df = model.transform(
        split.test.select(features, *exprs("date", "ticker", "distress AS y_true"))
    )
    return scored_df.select(
        "date",
        "ticker",
        "y_true",
        vector_to_array(F.col("probability"))[1].alias("score"),
    )
