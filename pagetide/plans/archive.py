"""Parsing and data quality queries for the count files."""

from pyspark.sql import DataFrame, SparkSession

from pagetide.jobs.ingest import QUARANTINE
from pagetide.operators.archive import (
    audit_files,
    daily_delays,
    gaps,
    parse_file_periods,
)
from pagetide.operators.counts import LINE_FIELDS, rejected_lines
from pagetide.plans.inputs import open_store, read_counts, read_lines


def parse_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid count lines into typed rows, keeping the raw titles."""
    return read_counts(spark, data_dir).select("file_path", "hour_start", *LINE_FIELDS)


def rejected_count_lines(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Write invalid lines and their rejection reasons to the quarantine table, and return it."""
    store = open_store(spark, keep_in)
    with store.transaction() as transaction:
        transaction.replace(QUARANTINE, rejected_lines(read_lines(spark, data_dir)))
    return store.read(QUARANTINE)


def file_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the hour, day, month and year from each file name."""
    return parse_file_periods(read_lines(spark, data_dir, for_parsing=False))


def count_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's valid, invalid and duplicate lines, and if a strict load accepts it."""
    return audit_files(read_lines(spark, data_dir, for_parsing=False))


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file delivery delays per day, to help decide how long to wait before publishing."""
    return daily_delays(read_lines(spark, data_dir, for_parsing=False))


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gaps in the archive, which leave the totals of longer periods incomplete."""
    return gaps(read_counts(spark, data_dir))
