"""Input readers and storage helpers shared by the named queries."""

from pyspark.sql import DataFrame, SparkSession

from pagetide.functions.periods import ALL_DAYS, DayRange, Granularity
from pagetide.jobs.date_range import CountSource
from pagetide.operators.counts import accepted_counts
from pagetide.operators.rollups import daily_views
from pagetide.runtime import scratch_folder
from pagetide.sources.store import TableStore


class DataFolder(str):
    """A path to a query's input tables, accepted by every named query in place of a plain string.

    `days` limits the counts to a date range. `counts` reads them from any `CountSource` directory.
    """

    days: DayRange
    counts: str

    def __new__(
        cls, location: str, days: DayRange = ALL_DAYS, counts: str | None = None
    ):
        folder = super().__new__(cls, location)
        folder.days, folder.counts = days, counts or str(location)
        return folder


def _count_source(spark: SparkSession, data_dir: str) -> CountSource:
    folder = data_dir if isinstance(data_dir, DataFolder) else DataFolder(data_dir)
    return CountSource(spark, folder.counts, folder.days)


def read_lines(
    spark: SparkSession, data_dir: str, for_parsing: bool = True
) -> DataFrame:
    """Read the archive's raw lines. If `for_parsing`, repartition small tables across all cores."""
    return _count_source(spark, data_dir).lines(for_parsing)


def read_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive's valid count lines, keeping the raw titles."""
    return accepted_counts(read_lines(spark, data_dir))


def read_totals(
    spark: SparkSession, data_dir: str, granularity: Granularity
) -> DataFrame:
    """Read the archive's page totals at the given granularity."""
    return _count_source(spark, data_dir).totals(granularity)


def most_hours(spark: SparkSession, data_dir: str) -> int:
    """Return an upper bound on the number of hours in the archive without reading any lines."""
    return _count_source(spark, data_dir).most_hours()


def read_daily_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive's views per day and page, with the hours in which each page has data."""
    return daily_views(_count_source(spark, data_dir).cleaned_counts())


def open_store(spark: SparkSession, store_dir: str | None) -> TableStore:
    """Open the store in `store_dir`, defaulting to an empty one in the shared scratch directory."""
    return TableStore(spark, store_dir or scratch_folder(spark, "tables"))
