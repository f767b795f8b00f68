"""Deterministic k-means for low-dimensional, dense feature vectors."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.models.layout import repartition_deterministically
from pagetide.runtime import materialize_with_metrics

_SEED = 1
# Iterate until no centroid moves by more than rounding error, with no effective iteration limit.
_CONVERGENCE_PARAMS = {"tol": 1e-9, "maxIter": 2**31 - 1}


def with_clusters(
    rows: DataFrame, features_col: str, key_cols: Sequence[str], clusters: int
) -> DataFrame:
    """Fit up to `clusters` clusters on an array column, and add each row's `cluster_id`."""
    rows, metrics = materialize_with_metrics(rows, count=F.count("*"))
    if not metrics["count"]:
        return rows.withColumn("cluster_id", F.lit(0))
    points = rows.withColumn("features", array_to_vector(features_col))
    estimator = KMeans(
        k=clusters, seed=_SEED, predictionCol="cluster_id", **_CONVERGENCE_PARAMS
    )
    model = estimator.fit(
        repartition_deterministically(points, key_cols, metrics["count"])
    )
    return model.transform(points).drop("features")
