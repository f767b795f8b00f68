"""Query plan helpers for shuffle reuse, repartitioning and skew-tolerant joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from pagetide.sources.files import source_bytes

# Maximum row count for an explicit broadcast hint, assuming narrow rows.
MAX_BROADCAST_ROWS = 500_000


def fence(rows: DataFrame) -> DataFrame:
    """Add an optimizer barrier: a no-op generator that blocks filter pushdown and column pruning.

    Spark reuses a shuffle only between branches with identical plans. Optimizing each branch
    separately makes the plans diverge, so each rescans the input. Apply this after an aggregation
    read by several branches so that they share one scan and one shuffle without caching or
    writing. It also prevents expensive column expressions from being inlined into filters.
    """
    return rows.select(F.inline(F.array(F.struct("*"))))


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, whose join keys may be skewed, to a `lookup` table with one row per key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small. Otherwise it splits
    skewed partitions across tasks, but only when both sides come directly from a shuffle. `fence`
    guarantees this even if the lookup table was just grouped by the join keys.
    """
    return rows.join(fence(lookup), list(keys), how)


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if `row_count` is at most `MAX_BROADCAST_ROWS`. Assumes narrow rows."""
    return F.broadcast(rows) if row_count <= MAX_BROADCAST_ROWS else rows


def repartition_and_group(rows: DataFrame, *keys: str) -> GroupedData:
    """Repartition and group by `keys` for collecting into arrays. Group sizes must be bounded.

    Map-side partial aggregation would not reduce the data size, so the shuffle comes first.
    """
    return rows.repartition(*keys).groupBy(*keys)


def repartition_by_size(
    rows: DataFrame, keys: Sequence[str], bytes_per_task: int
) -> DataFrame:
    """Repartition by `keys`, with one partition per `bytes_per_task` of source file data.

    AQE only coalesces the configured number of shuffle partitions, based on their compressed
    size. Use this for aggregations that need far more memory than that size suggests.
    """
    input_bytes = source_bytes(rows)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if not input_bytes:
        return rows.repartition(*keys)
    return rows.repartition(max(parallelism, input_bytes // bytes_per_task + 1), *keys)


def task_count(rows: DataFrame, bytes_per_task: int) -> int:
    """Return a task count of one per `bytes_per_task` of source data, and at least one per core.

    Falls back to `spark.sql.shuffle.partitions` if the source size is unknown.
    """
    spark = rows.sparkSession
    input_bytes = source_bytes(rows)
    if not input_bytes:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, input_bytes // bytes_per_task + 1)


def repartition_with_task_id(
    rows: DataFrame, keys: Sequence[str], num_tasks: int
) -> DataFrame:
    """Hash-partition rows by `keys` and add the partition ID as a `task` column.

    Grouping by keys that include `task` needs no further shuffle. Neither does joining on them, if
    the other side is co-partitioned with `repartitionById`. As with `fence`, all downstream
    branches reuse the shuffle.
    """
    task_id = F.zeroifnull(F.pmod(F.xxhash64(*keys), num_tasks)).cast("int")
    partitioned = rows.withColumn("task", task_id).repartitionById(num_tasks, "task")
    return partitioned.select("task", F.inline(F.array(F.struct(*rows.columns))))
