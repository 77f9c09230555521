"""Probability calibration for class-balanced scores, which overstate the observed risk."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions.sql import exprs
from brinkwatch.runtime import checkpointed


def calibration_curve(scored_df: DataFrame, n_buckets: int = 1000) -> DataFrame:
    """Fit a non-decreasing ``probability`` to the observed distress rate of each score bucket.

    Rows are aggregated by bucket first, so the isotonic regression runs on at most ``n_buckets`` weighted points.
    """
    bucket = F.expr(
        f"int(least(floor({n_buckets} * score), {n_buckets - 1})) AS bucket"
    )
    count_exprs = exprs("count(*) AS n_rows", "count_if(distress = 1) AS n_distress")
    counts_df = checkpointed(scored_df.groupBy(bucket).agg(*count_exprs))
    if counts_df.isEmpty():
        return counts_df.selectExpr("*", "double(NULL) AS probability")
    points_df = counts_df.selectExpr(
        "*", "double(bucket) AS features", "n_distress / n_rows AS label"
    )
    model = IsotonicRegression(weightCol="n_rows", predictionCol="probability").fit(
        points_df
    )
    return model.transform(points_df).drop("features", "label")
