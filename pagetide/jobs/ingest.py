"""Ingest count files and page dumps into typed tables, quarantining invalid lines."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.periods import parse_compact_time
from pagetide.operators.counts import (
    accepted_counts,
    validate_lines,
    with_clean_titles,
    with_period_fields,
)
from pagetide.operators.matching import TITLE_KEY, deduplicate_pages, title_views
from pagetide.runtime import run_concurrently, session_with_defaults, staging_area
from pagetide.sources.count_files import read_count_files
from pagetide.sources.dump_files import COMBINED_LAYOUT, SITE_LAYOUT, read_dump_files
from pagetide.sources.store import Table, TableStore

COUNTS = Table(
    "counts",
    "projectcode string, pagename string, pageviews bigint, bytes bigint, "
    "year string, month string, day string, hour string",
    partition_by=("year", "month"),
)
PAGES = Table(
    "pages",
    "page_id bigint, projectcode string, page_namespace int, page_title string, "
    "page_is_redirect boolean, touched_at timestamp_ntz, page_len bigint",
)
VIEWED_PAGES = Table(PAGES.name, f"{PAGES.columns}, pageviews bigint")
QUARANTINE = Table("quarantine", "file_path string, line string, reason string")

_WRITE_SETTINGS = {
    # With a single writer, a task first sorts all its rows by output partition, and gzip files
    # are not splittable. A count file writes to just two partitions: its month and the quarantine.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # A row group is fully buffered by its writer, and is later read by a single task.
    "parquet.block.row.count.limit": "300000",
}


def ingest_count_files(
    spark: SparkSession, input_folder: str, output_folder: str, strict: bool = False
) -> TableStore:
    """Load cleaned, dated count records into `counts` and invalid lines into `quarantine`.

    Every run overwrites both tables. In strict mode, any invalid line fails the run and nothing is
    published. Rows are written as they are read, so a task does not buffer a large file.
    """
    session = session_with_defaults(spark, _WRITE_SETTINGS)
    validated = validate_lines(read_count_files(session, input_folder), strict)
    _publish(with_period_fields(with_clean_titles(validated)), COUNTS, output_folder)
    return TableStore(spark, output_folder)


def ingest_page_dump(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    layout: str = COMBINED_LAYOUT,
    projectcode: str | None = None,
) -> TableStore:
    """Load tab-separated dump files into `pages` and invalid lines into `quarantine`."""
    pages = _read_validated_pages(spark, {input_folder: projectcode}, layout)
    return _publish(pages, PAGES, output_folder)


def ingest_site_dumps(
    spark: SparkSession,
    count_folder: str,
    output_folder: str,
    dumps: Mapping[str, str],
    layout: str = SITE_LAYOUT,
) -> TableStore:
    """Load per-site dumps into one `pages` table, enriched with pageviews from the count files.

    `dumps` maps each dump file or folder to its project code. When pages share a title, the views
    go to the one with the highest id. Redirects are not resolved. Lines that do not match the
    layout go to `quarantine`. Every run overwrites both tables.
    """
    store = TableStore(spark, output_folder)
    views_by_title = title_views(accepted_counts(read_count_files(spark, count_folder)))
    with staging_area(spark) as save, store.transaction() as transaction:
        is_valid = F.isnull("reason")
        validated = _read_validated_pages(spark, dumps, layout)
        validated = save(validated.withColumn("line", F.when(~is_valid, F.col("line"))))
        pages = validated.filter(is_valid)
        views_by_page = deduplicate_pages(pages.select(*TITLE_KEY, "page_id")).join(
            views_by_title, TITLE_KEY
        )
        enriched = pages.join(views_by_page, [*TITLE_KEY, "page_id"], "left").fillna(
            0, ["pageviews"]
        )
        run_concurrently(
            spark,
            partial(transaction.replace, VIEWED_PAGES, enriched),
            partial(transaction.replace, QUARANTINE, validated.filter(~is_valid)),
        )
    return store


def _read_validated_pages(
    spark: SparkSession, dumps: Mapping[str, str | None], layout: str
) -> DataFrame:
    df = read_dump_files(spark, dumps, layout)
    return df.withColumn("touched_at", parse_compact_time(F.col("page_touched")))


def _publish(validated: DataFrame, table: Table, output_folder: str) -> TableStore:
    store = TableStore(validated.sparkSession, output_folder)
    with store.transaction() as transaction:
        transaction.replace_either(validated, F.isnull("reason"), table, QUARANTINE)
    return store
