"""Archive sources that support incremental loading.

A *delivery* is a single arrival of a file, keyed by `file_path` and `delivered_at`.
"""

import re
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.operators.sharing import broadcast_if_small
from pagetide.sources.count_files import estimated_lines, read_count_files
from pagetide.sources.files import Folder

DELIVERY = ["file_path", "delivered_at"]
DELIVERY_SCHEMA = "file_path string, delivered_at timestamp_ntz"


class Archive(Protocol):
    def deliveries(self) -> DataFrame:
        """Return one row per delivery received so far."""

    def lines(self, deliveries: DataFrame) -> DataFrame:
        """Read the lines of the given deliveries without scanning the whole archive."""

    def line_counts(self, deliveries: DataFrame) -> DataFrame:
        """Estimate the number of `lines` per `file_path` for the given deliveries."""


class FolderArchive:
    """An archive of count files in a folder, using modification time as the delivery time."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = Folder(spark, location)

    def deliveries(self) -> DataFrame:
        # Spark's readers skip zero-byte files, but an empty redelivery still replaces a file.
        mtimes = self._folder.modification_times()
        columns = [
            pa.array(mtimes, pa.string()),
            pa.array(mtimes.values(), pa.timestamp("ms")),
        ]
        return self._spark.createDataFrame(pa.table(columns, DELIVERY), DELIVERY_SCHEMA)

    def lines(self, deliveries: DataFrame) -> DataFrame:
        return read_count_files(self._spark, self._paths(deliveries))

    def line_counts(self, deliveries: DataFrame) -> DataFrame:
        return estimated_lines(self._spark, self._paths(deliveries))

    def _paths(self, deliveries: DataFrame) -> list[str]:
        # Spark's reader takes a list of paths and treats each as a glob, so escape metacharacters.
        paths = [
            self._folder / row.file_path
            for row in deliveries.select("file_path").collect()
        ]
        return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]


class TableArchive:
    """An archive of count lines in a table with `file_path`, `delivered_at` and `line` columns.

    An optional `listing` with one row per delivery avoids scanning the table to discover them.
    Deliveries missing from the listing are not reported.
    """

    def __init__(self, lines: DataFrame, listing: DataFrame | None = None):
        self._lines = lines
        self._listing = (
            lines.select(*DELIVERY).distinct() if listing is None else listing
        )

    def deliveries(self) -> DataFrame:
        return self._listing.select(*DELIVERY)

    def lines(self, deliveries: DataFrame) -> DataFrame:
        lines = self._delivered(deliveries)
        # Repartition for parsing only if the lines are concentrated in too few partitions to use
        # half the cores. This bounds the shuffle to that many partitions regardless of table size.
        parallelism = lines.sparkSession.sparkContext.defaultParallelism
        partition_counts = lines.groupBy(F.spark_partition_id()).count()
        num_rows, max_partition_rows = partition_counts.agg(
            F.sum("count"), F.max("count")
        ).first()
        if num_rows and 2 * num_rows < parallelism * max_partition_rows:
            return lines.repartition(parallelism, "file_path", "line")
        return lines

    def line_counts(self, deliveries: DataFrame) -> DataFrame:
        return (
            self._delivered(deliveries)
            .groupBy("file_path")
            .agg(F.count("*").alias("lines"))
        )

    def _delivered(self, deliveries: DataFrame) -> DataFrame:
        bounds = [agg_fn("delivered_at").cast("string") for agg_fn in (F.min, F.max)]
        num_deliveries, min_time, max_time = deliveries.agg(
            F.count("*"), *bounds
        ).first()
        delivery_keys = broadcast_if_small(deliveries.select(*DELIVERY), num_deliveries)
        # Predicate pushdown on the time range skips the row groups of other deliveries.
        in_range = self._lines.filter(F.col("delivered_at").between(min_time, max_time))
        return in_range.join(delivery_keys, DELIVERY, "left_semi")
