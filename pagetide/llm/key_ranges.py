"""Deterministic range partitioning and sorting, with boundaries that depend only on the data.

Spark's built-in range partitioning resamples on each run, so the same input would produce different
output files.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_RANGES = 16
MAX_RANGES = 1 << 15
_SAMPLES_PER_RANGE = 32


@dataclass(frozen=True)
class KeyRanges:
    """Ranges of an integer key column. Each value in the sorted `bounds` starts a new range."""

    key: str
    bounds: list[int]

    @classmethod
    def balance(
        cls,
        rows: DataFrame,
        key: str,
        weight: Column,
        target_weight: int,
        least: int = MIN_RANGES,
    ) -> "KeyRanges":
        """Compute ranges of about `target_weight` each, or smaller if needed for `least` ranges.

        Keys are sampled by hash in proportion to their weight, with a few dozen samples per range.
        """
        weighted = rows.select(key, weight.cast("bigint").alias("weight")).dropna(
            subset=key
        )
        total_weight = weighted.agg(F.sum("weight")).first()[0] or 0
        n_ranges = min(max(math.ceil(total_weight / target_weight), least), MAX_RANGES)
        sample_interval = max(total_weight // (n_ranges * _SAMPLES_PER_RANGE), 1)
        n_samples = F.floor(
            (F.col("weight") + F.pmod(F.xxhash64(key), F.lit(sample_interval)))
            / sample_interval
        )
        sample_counts = (
            weighted.filter(n_samples > 0).groupBy(key).agg(F.sum(n_samples)).toArrow()
        )
        sample = np.sort(
            np.repeat(sample_counts[0].to_numpy(), sample_counts[1].to_numpy())
        )
        split_indices = np.arange(1, n_ranges) * len(sample) // n_ranges
        return cls(key, sorted(set(sample[split_indices[split_indices > 0]].tolist())))

    def sort(self, rows: DataFrame, *then_by: Column | str) -> DataFrame:
        """Send range i to partition i and sort each partition by key, with nulls first."""
        partitioned = rows.repartitionById(len(self.bounds) + 1, self._number())
        return partitioned.sortWithinPartitions(self.key, *then_by)

    def _number(self) -> Column:
        """Return the partition ID (the number of bounds <= the key), using binary search."""
        bounds = F.split(F.lit(",".join(map(str, self.bounds))), ",").try_cast(
            "array<bigint>"
        )
        steps = [1 << bit for bit in range(len(self.bounds).bit_length(), -1, -1)]

        def advance(index: Column, step: Column) -> Column:
            can_advance = F.get(bounds, index + step - 1) <= F.col(self.key)
            return F.when(can_advance, index + step).otherwise(index)

        return F.aggregate(F.lit(steps), F.lit(0), advance)
