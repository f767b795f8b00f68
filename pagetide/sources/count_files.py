"""Hourly count files: plain or gzipped text, one line per page, with the hour in the file name."""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.periods import (
    ALL_DAYS,
    DayRange,
    count_file_name,
    file_hour,
    to_utc_ntz,
)
from pagetide.operators.counts import LINE_FIELDS
from pagetide.runtime import run_concurrently
from pagetide.sources.files import Folder, file_stream_reader, scanned_bytes

_TEXT_SCHEMA = "value string"
# About 200,000 lines, which take a single core several seconds to process.
_LARGE_GZIP_BYTES = 4 << 20
# Typical bytes per line, gzipped and uncompressed.
_GZIP_LINE_BYTES, _PLAIN_LINE_BYTES = 20, 60


def _as_lines(text_df: DataFrame, threshold_bytes: int) -> DataFrame:
    """Select lines with their file metadata, repartitioning large gzip files for parallel parsing.

    Gzip is not splittable, so each file is read by a single task. Other files are not shuffled.
    """
    file_name = F.col("_metadata.file_name")
    file_size = F.col("_metadata.file_size")
    is_large_gzip = file_name.endswith(".gz") & (file_size > threshold_bytes)
    columns = [
        F.col("_metadata.file_path").alias("file_path"),
        to_utc_ntz(F.col("_metadata.file_modification_time")).alias("delivered_at"),
        F.col("value").alias("line"),
    ]
    parallelism = text_df.sparkSession.sparkContext.defaultParallelism
    repartitioned = (
        text_df.filter(is_large_gzip).select(*columns).repartition(parallelism)
    )
    return text_df.filter(~is_large_gzip).select(*columns).union(repartitioned)


def read_count_files(
    spark: SparkSession, paths: str | Sequence[str], days: DayRange = ALL_DAYS
) -> DataFrame:
    """Read lines from the files under `paths`, with `file_path` and `delivered_at` columns.

    Files outside the `days` range are pruned by name and never opened.
    """
    text_df = spark.read.schema(_TEXT_SCHEMA).text(paths, recursiveFileLookup=True)
    if days == ALL_DAYS:
        total_bytes = scanned_bytes(text_df)
    else:
        text_df = text_df.filter(days.holds(file_hour(F.col("_metadata.file_name"))))
        in_range = _file_sizes(spark, paths).filter(
            days.holds(file_hour(F.col("file_path")))
        )
        total_bytes = in_range.agg(F.sum("length")).first()[0] or 0
    bytes_per_core = total_bytes // spark.sparkContext.defaultParallelism
    return _as_lines(text_df, max(bytes_per_core, _LARGE_GZIP_BYTES))


def _file_sizes(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files.select(F.col("path").alias("file_path"), "length")


def estimated_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Estimate `lines` per `file_path` under `paths` from file sizes, without opening any file."""
    is_gzip = F.col("file_path").endswith(".gz")
    lines = F.ceil(
        F.col("length") / F.when(is_gzip, _GZIP_LINE_BYTES).otherwise(_PLAIN_LINE_BYTES)
    )
    return _file_sizes(spark, paths).select("file_path", lines.alias("lines"))


def stream_count_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from files arriving under `folder`."""
    text_df = file_stream_reader(spark, _TEXT_SCHEMA, files_per_batch).text(folder)
    return _as_lines(text_df, _LARGE_GZIP_BYTES)


def write_count_files(counts: DataFrame, location: str) -> list[str]:
    """Write counts as one gzip file per hour, sorted by project and title, and return the paths.

    Large hours are sorted and compressed by multiple tasks, whose part files are concatenated in
    order as gzip members. Each file is published atomically, replacing any file of the same name.
    """
    lines = (
        counts.withColumn("name", count_file_name(F.col("hour_start")))
        .orderBy("name", "projectcode", "pagename")
        .select("name", F.concat_ws(" ", *LINE_FIELDS))
    )
    folder = Folder(counts.sparkSession, location)
    with folder.workspace() as staging:
        lines.write.partitionBy("name").text(staging.location, compression="gzip")
        part_files = defaultdict(list)
        for part in staging.find("*/part-*"):
            part_files[part.split("/")[0].removeprefix("name=")].append(part)

        def publish(name: str) -> None:
            staged_file, *other_parts = part_files[name]
            if other_parts:
                staging.create_file(
                    staged_file := name, b"", followed_by=part_files[name]
                )
            folder.move_in(staging / staged_file, name, replace=True)

        run_concurrently(
            counts.sparkSession, *(partial(publish, name) for name in part_files)
        )
    return [folder / name for name in part_files]
