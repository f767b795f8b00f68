"""Partition rows by output period so that aggregation and writing share a single shuffle."""

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from pagetide.functions.periods import Granularity

# Minimum lines per task to justify its output files, and maximum average lines per task. A task
# aggregates and sorts its groups in memory, at a few hundred bytes per group.
_FEWEST_LINES, _MOST_LINES = 50_000, 300_000


@dataclass(frozen=True)
class PeriodPartitioner:
    """Range-partitions the periods of a `layout` into equal-sized tasks by cumulative line count.

    Small periods share a task and large ones are split across tasks, so the file count is at most
    the number of periods plus the number of tasks. `hour_lines` maps each hour label to its line
    count. Inaccurate estimates only cause task skew.
    """

    layout: Granularity
    hour_lines: Mapping[str, int]

    def group(self, rows: DataFrame, time_col: str, *keys: str) -> GroupedData:
        """Group like `rows.groupBy(time_col, *keys)`, adding the partition ID as a `task` key."""
        spark, period_sizes = rows.sparkSession, Counter()
        for hour, line_count in sorted(self.hour_lines.items()):
            # Lines without a timestamp have an empty label.
            period_sizes[hour and self.layout.enclosing_label(hour)] += line_count
        *offsets, total_lines = accumulate(period_sizes.values(), initial=0)
        min_partitions = min(
            total_lines // _FEWEST_LINES + 1, spark.sparkContext.defaultParallelism
        )
        num_partitions = max(min_partitions, math.ceil(total_lines / _MOST_LINES))

        # Small enough to broadcast: one row per calendar period.
        schema = pa.schema(
            {"label": pa.string(), "start": pa.int64(), "size": pa.int64()}
        )
        ranges = pa.table(
            [list(period_sizes), offsets, list(period_sizes.values())], schema=schema
        )
        ranges = F.broadcast(spark.createDataFrame(ranges))
        position = F.col("start") + F.pmod(
            F.xxhash64(*keys), F.greatest("size", F.lit(1))
        )
        partition_id = F.zeroifnull(
            F.floor(position * num_partitions / (total_lines + 1))
        ).cast("int")
        return (
            rows.join(
                ranges, self.layout.label(F.col(time_col)) == F.col("label"), "left"
            )
            .select(*rows.columns, partition_id.alias("task"))
            .repartitionById(num_partitions, "task")
            .groupBy("task", time_col, *keys)
        )
