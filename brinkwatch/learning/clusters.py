"""Clustering of issuers into peer groups by return, volatility and drawdown."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions.sql import array, exprs
from brinkwatch.learning.model import standardized
from brinkwatch.learning.moments import CONSTANT_FEATURE_THRESHOLD
from brinkwatch.runtime import checkpointed, create_local_dataframe

_CLUSTER_FEATURES = {
    "mean_ret": "ret_30d",
    "mean_vol": "vol_30d",
    "mean_drawdown": "mdd_90d",
}
_N_RESTARTS = 10


def _with_feature_vectors(df: DataFrame) -> DataFrame:
    moments = df.selectExpr(
        *(
            f"array(avg({feature}), stddev_pop({feature}))"
            for feature in _CLUSTER_FEATURES
        )
    ).first()
    scaled_features = (
        standardized(
            feature,
            mean or 0.0,
            stddev if stddev and stddev >= CONSTANT_FEATURE_THRESHOLD else 1.0,
        )
        for feature, (mean, stddev) in zip(_CLUSTER_FEATURES, moments)
    )
    return df.selectExpr("*", f"{array(*scaled_features)} AS point")


def _assign_clusters(points_df: DataFrame, k: int, seed: int) -> DataFrame:
    """Add a ``prediction`` column with each point's cluster ID."""
    distinct_points = points_df.select("point").distinct().take(k + 1)
    if len(distinct_points) <= k:
        rows = [
            (row.point, cluster_id) for cluster_id, row in enumerate(distinct_points)
        ]
        labels_df = create_local_dataframe(
            points_df.sparkSession,
            rows,
            {"point": "array<double>", "prediction": "int"},
        )
        return points_df.join(labels_df, "point")
    vectors_df = points_df.withColumn("features", array_to_vector(F.col("point")))
    # K-means can produce an empty cluster; if so, retry with a different initialization.
    for restart in range(_N_RESTARTS):
        model = KMeans(
            k=k, seed=seed + restart, maxIter=500, tol=1e-4, initSteps=2 + restart
        ).fit(vectors_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(vectors_df)
    raise RuntimeError(f"K-means left a cluster empty in each of {_N_RESTARTS} starts")


def risk_clusters(factors_df: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Return each ticker's mean factors, k-means ``cluster`` and Euclidean ``distance`` to the cluster centroid.

    Factors are standardized across all tickers. Clusters are numbered in ascending order of mean volatility.
    """
    means = (
        f"avg({factor}) AS {feature}" for feature, factor in _CLUSTER_FEATURES.items()
    )
    clustered_df = _assign_clusters(
        _with_feature_vectors(
            checkpointed(factors_df.groupBy("ticker").agg(*exprs(*means)))
        ),
        k,
        seed,
    )
    dims = range(len(_CLUSTER_FEATURES))
    centroid = array(*(f"avg(point[{dim}])" for dim in dims))
    clusters = (
        clustered_df.groupBy("prediction")
        .agg(*exprs("avg(mean_vol) AS volatility", f"{centroid} AS centre"))
        .collect()
    )
    clusters.sort(key=lambda row: (row.volatility, row.centre))
    centroids_df = create_local_dataframe(
        factors_df.sparkSession,
        [
            (row.prediction, cluster_id, row.centre)
            for cluster_id, row in enumerate(clusters)
        ],
        {"prediction": "int", "cluster": "int", "centre": "array<double>"},
    )
    squared_distance = " + ".join(
        f"pow(point[{dim}] - centre[{dim}], 2)" for dim in dims
    )
    joined_df = clustered_df.join(centroids_df, "prediction")
    return joined_df.selectExpr(
        "ticker", *_CLUSTER_FEATURES, "cluster", f"sqrt({squared_distance}) AS distance"
    )
