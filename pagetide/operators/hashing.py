"""Fixed-size Spark ML TF-IDF vectors built with feature hashing.

The result matches `HashingTF` followed by `IDF` over all hourly rows. `IDF` does not support row
weights, so document frequencies are aggregated here from the much smaller corpus of titles.
"""

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.operators.terms import term_counts

NUM_FEATURES = 100_000


def bucket_indices(vector_col: str) -> Column:
    """Return the indices of a sparse vector column in ascending order."""
    return F.unwrap_udt(vector_col)["indices"]


def values(vector_col: str) -> Column:
    """Return the values of a sparse vector column, in the same order as `bucket_indices`."""
    return F.unwrap_udt(vector_col)["values"]


def fit_hashed_tfidf(
    corpus: DataFrame, num_features: int = NUM_FEATURES
) -> PipelineModel:
    """Fit a model that maps `tokens` to `raw_features` (term counts) and `features` (TF-IDF)."""
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="raw_features", numFeatures=num_features
    )
    # Add a sentinel bucket to every document; its frequency is the total document count.
    bucket = F.explode(
        F.array_append(bucket_indices("raw_features"), num_features)
    ).alias("bucket")
    freq_table = (
        hashing_tf.transform(corpus)
        .select(bucket, "documents")
        .groupBy("bucket")
        .agg(F.sum("documents").alias("doc_freq"))
        .toArrow()
    )
    doc_freq = np.zeros(num_features + 1)
    doc_freq[freq_table["bucket"].to_numpy()] = freq_table["doc_freq"].to_numpy()
    idf = Vectors.dense(np.log((doc_freq[-1] + 1) / (doc_freq[:-1] + 1)))
    scaler = ElementwiseProduct(
        scalingVec=idf, inputCol="raw_features", outputCol="features"
    )
    return PipelineModel([hashing_tf, scaler])


def weights_by_term(titles: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Explode vectors into one row per `term`, with its `bucket` and the bucket's TF and weight."""
    hashing_tf = HashingTF(
        inputCol="alone", outputCol="located", numFeatures=num_features
    )
    unpacked = titles.select(
        "pagename",
        "tokens",
        bucket_indices("raw_features").alias("buckets"),
        values("raw_features").alias("counts"),
        values("features").alias("weights"),
    )
    position = F.array_position("buckets", F.col("bucket")).cast("int")
    return (
        hashing_tf.transform(term_counts(unpacked).withColumn("alone", F.array("term")))
        .withColumn("bucket", bucket_indices("located")[0])
        .select(
            "pagename",
            "term",
            "tf",
            "bucket",
            F.element_at("counts", position).cast("int").alias("bucket_tf"),
            F.element_at("weights", position).alias("weight"),
        )
    )
