"""Read and write rankings as single CSV files with a header, for spreadsheets and plotting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pagetide.functions.periods import Granularity
from pagetide.operators.rollups import with_calendar_fields
from pagetide.sources.files import Folder

TOP_LIST_FILE = "top_pages.csv"

# RFC 4180: quotes are escaped by doubling, and whitespace is preserved.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_single_csv(
    rows: DataFrame, location: str, name: str, sort_keys: Sequence[str]
) -> None:
    """Write `rows` to a single sorted CSV file, atomically replacing any previous version.

    Range partitions are sorted and written in parallel. Only the final concatenation is serial.
    """
    folder = Folder(rows.sparkSession, location)
    header = ",".join(rows.columns) + "\n"
    with folder.workspace() as staging:
        rows.orderBy(*sort_keys).write.options(**_CSV_OPTIONS).csv(staging.location)
        staging.create_file(name, header.encode(), followed_by=staging.find("part-*"))
        folder.move_in(staging / name, name, replace=True)


def write_top_list(ranked: DataFrame, granularity: Granularity, location: str) -> None:
    """Write ranked totals sorted by period and rank, breaking ties by title and project."""
    sort_keys = [
        *granularity.field_names,
        granularity.rank_column,
        "pagename",
        "projectcode",
    ]
    write_single_csv(
        with_calendar_fields(ranked, granularity), location, TOP_LIST_FILE, sort_keys
    )


def read_single_csv(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read a CSV file or its folder, failing on a mismatched header or malformed row.

    A leading byte-order mark is skipped, and empty string fields are read as "" rather than null.
    """
    strict_options = {"header": True, "mode": "FAILFAST", "enforceSchema": False}
    return spark.read.csv(location, schema, **strict_options, **_CSV_OPTIONS).fillna("")


def read_top_list(
    spark: SparkSession, granularity: Granularity, location: str
) -> DataFrame:
    """Read ranked totals from a top-pages CSV file or its folder."""
    string_columns = ["pagename", "projectcode", *granularity.field_names]
    schema = ", ".join(f"{name} string" for name in string_columns)
    schema += f", bytes bigint, pageviews bigint, {granularity.rank_column} int"
    return (
        read_single_csv(spark, location, schema)
        .withColumn("period_start", granularity.start_from_fields())
        .withColumnRenamed(granularity.rank_column, "period_rank")
        .select(
            "period_start",
            "projectcode",
            "pagename",
            "bytes",
            "pageviews",
            "period_rank",
        )
    )
