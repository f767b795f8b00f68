"""Date range queries over count files, the ingested table or stored rollups."""

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.periods import (
    ALL_DAYS,
    DayRange,
    Granularity,
    file_hour,
    extract_file_timestamp,
)
from pagetide.jobs.incremental import ROLLUPS
from pagetide.jobs.ingest import COUNTS
from pagetide.operators.counts import accepted_counts, with_clean_titles
from pagetide.operators.ranking import TOP_RANKS, top_pages
from pagetide.operators.rollups import (
    PAGE_KEY,
    sum_measures,
    page_totals,
    roll_up,
    spelling_totals,
)
from pagetide.runtime import staging_area
from pagetide.sources.count_files import estimated_lines, read_count_files
from pagetide.sources.csv_files import TOP_LIST_FILE, read_single_csv, write_single_csv
from pagetide.sources.files import Folder
from pagetide.sources.store import Snapshot, TableStore
from pagetide.sources.tables import read_on_all_cores, read_table

_RANGE_TOP_PAGES_SCHEMA = "projectcode string, pagename string, pageviews bigint, bytes bigint, range_rank int"
_LARGE_FILE_LINES = 200_000


@dataclass(frozen=True)
class CountSource:
    """Reader for the counts in a date range that detects the source format from folder contents.

    Supports the `count_lines.parquet` table and the output of the ingest or merge job, falling
    back to raw count files. Files and month partitions outside `days` are pruned.
    """

    spark: SparkSession
    location: str
    days: DayRange = ALL_DAYS

    @cached_property
    def _stored(self) -> Snapshot:
        return TableStore(self.spark, self.location).snapshot()

    @property
    def _has_totals(self) -> bool:
        return all(table.name in self._stored.folders for table in ROLLUPS.values())

    @property
    def _has_line_table(self) -> bool:
        return Folder(self.spark, self.location).exists("count_lines.parquet")

    def lines(self, for_parsing: bool = True) -> DataFrame:
        """Read the raw lines. Raises ValueError for job output, which does not retain them."""
        if self._stored.folders:
            raise ValueError(
                f"this needs count files, but {self.location} is the output of a job"
            )
        if not self._has_line_table:
            return read_count_files(self.spark, self.location, self.days)
        reader = read_on_all_cores if for_parsing else read_table
        lines = reader(self.spark, self.location, "count_lines")
        if self.days == ALL_DAYS:
            return lines
        return lines.filter(self.days.holds(file_hour(F.col("file_path"))))

    def most_hours(self) -> int:
        """Return an upper bound on the number of hours, based on the file or partition count."""
        if self._has_totals:
            return 24 * len(self._stored.periods(ROLLUPS[Granularity.DAY]))
        if self._has_line_table:
            return self.lines(for_parsing=False).select("file_path").distinct().count()
        if not self._stored.folders:
            return len(self.lines().inputFiles())
        return (
            24 * 31 * self.cleaned_counts().select("year", "month").distinct().count()
        )

    def cleaned_counts(self) -> DataFrame:
        """Return `hour_start`, the cleaned page, `pageviews` and `bytes`, possibly pre-aggregated."""
        if self._has_totals:
            return self.totals(Granularity.HOUR).withColumnRenamed(
                "period_start", "hour_start"
            )
        if COUNTS.name not in self._stored.folders:
            return with_clean_titles(accepted_counts(self.lines()))
        month = F.concat_ws("-", "year", "month")
        day = F.concat_ws("-", "year", "month", "day")
        first_day = self.days.first.isoformat()
        last_day = self.days.last.isoformat()
        return (
            self._stored.read(COUNTS)
            .filter(
                month.between(first_day[:7], last_day[:7])
                & day.between(first_day, last_day)
            )
            .withColumn("hour_start", Granularity.HOUR.start_from_fields())
        )

    def totals(self, granularity: Granularity) -> DataFrame:
        """Return page totals per period. Partial periods include only the days within the range."""
        if self._has_totals:
            return self._stored_totals(granularity)
        if COUNTS.name in self._stored.folders:
            return spelling_totals(self.cleaned_counts(), granularity)
        return page_totals(accepted_counts(self.lines()), granularity)

    def range_totals(self) -> DataFrame:
        """Return page totals for the whole date range, without first aggregating by period."""
        if self._has_totals:
            counts = reduce(DataFrame.union, self._stored_parts(Granularity.YEAR))
        elif COUNTS.name in self._stored.folders:
            counts = self.cleaned_counts()
        else:
            counts = with_clean_titles(
                self._add_up_spellings(accepted_counts(self.lines()))
            )
        return counts.groupBy(*PAGE_KEY).agg(*sum_measures())

    def _add_up_spellings(self, counts: DataFrame) -> DataFrame:
        """Aggregate counts by raw title, with separate output rows for large gzip files.

        Each gzip file is read by a single task and has one line per page. Map-side aggregation
        would buffer all its rows without reducing the shuffle, so large files are repartitioned first.
        """
        dfs = [counts]
        if large_files := self._large_gzip_files():
            is_large = extract_file_timestamp(F.col("file_path")).isin(
                list(large_files)
            )
            parallelism = self.spark.sparkContext.defaultParallelism
            num_partitions = max(
                parallelism, sum(large_files.values()) // _LARGE_FILE_LINES + 1
            )
            dfs = [
                counts.filter(~is_large),
                counts.filter(is_large).repartition(num_partitions, *PAGE_KEY),
            ]
        return reduce(
            DataFrame.union, (df.groupBy(*PAGE_KEY).agg(*sum_measures()) for df in dfs)
        )

    def _large_gzip_files(self) -> dict[int, int]:
        """Return estimated line counts of large gzip files in the range, keyed by file timestamp."""
        if self._has_line_table:
            return {}
        path = F.col("file_path")
        files = estimated_lines(self.spark, self.location).filter(
            self.days.holds(file_hour(path))
        )
        large_files = files.filter(
            path.endswith(".gz") & (F.col("lines") > _LARGE_FILE_LINES)
        )
        return dict(
            large_files.groupBy(extract_file_timestamp(path)).sum("lines").collect()
        )

    def _stored_totals(self, granularity: Granularity) -> DataFrame:
        complete, *partials = self._stored_parts(granularity)
        return (
            complete.union(roll_up(reduce(DataFrame.union, partials), granularity))
            if partials
            else complete
        )

    def _stored_parts(self, granularity: Granularity) -> list[DataFrame]:
        """Read the coarsest rollups that fit within the range, and finer ones at its boundaries."""
        levels = list(Granularity)
        dfs, coarser_level = [], None
        for level in reversed(levels[: levels.index(granularity) + 1]):
            periods = [
                period
                for period in filter(
                    self.days.covers, self._stored.periods(ROLLUPS[level])
                )
                if not (
                    coarser_level
                    and self.days.covers(coarser_level.enclosing_label(period))
                )
            ]
            if periods or not dfs:
                dfs.append(
                    self._stored.read(ROLLUPS[level], periods).drop("last_delivered_at")
                )
            coarser_level = level
        return dfs


def publish_range_top_pages(
    spark: SparkSession,
    source: str,
    output_folder: str,
    first_day: str | None = None,
    last_day: str | None = None,
    rank_limit: int = TOP_RANKS,
) -> DataFrame:
    """Write the top pages for a date range, including ties, to a single CSV file.

    `source` can be count files or the output of `ingest` or `merge`; all produce the same ranking.
    Both date bounds are inclusive and optional. Returns the rows of the written file.
    """
    count_source = CountSource(spark, source, DayRange.parse(first_day, last_day))
    with staging_area(spark) as materialize:
        totals = materialize(count_source.range_totals())
        ranked_pages = top_pages(
            totals.withColumn("range", F.lit(0)), rank_limit, "range", "range_rank"
        )
        result = ranked_pages.select(*PAGE_KEY, "pageviews", "bytes", "range_rank")
        write_single_csv(
            result, output_folder, TOP_LIST_FILE, ["range_rank", *PAGE_KEY]
        )
    return read_single_csv(
        spark, f"{output_folder}/{TOP_LIST_FILE}", _RANGE_TOP_PAGES_SCHEMA
    )
