"""Deterministic partitioning of training data for reproducible models."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame


def repartition_deterministically(
    rows: DataFrame, key_cols: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition and sort rows based only on the unique key `key_cols` and the row count.

    Spark ML estimators sample per partition, so a fixed seed reproduces a model only if the
    partitioning is independent of the cluster and of earlier shuffles. Every task returns a
    model-sized result in each iteration, so partitions grow in size as well as number: a million
    rows get 32 partitions, and a billion get about a thousand.
    """
    num_partitions = math.isqrt(row_count // 1_000) + 1
    return rows.repartition(num_partitions, *key_cols).sortWithinPartitions(*key_cols)
