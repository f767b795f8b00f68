"""Parse and validate raw count lines.

A `lines` DataFrame has `file_path` and `line`. A `counts` DataFrame holds the valid lines, parsed
into `hour_start`, `projectcode`, the raw requested `pagename`, `pageviews` and `bytes`.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.numbers import parse_integer
from pagetide.functions.periods import (
    Granularity,
    extract_file_timestamp,
    parse_timestamp_hour,
)
from pagetide.functions.titles import clean_title

# The fields of a count line, in order and separated by single spaces.
LINE_FIELDS = ["projectcode", "pagename", "pageviews", "bytes"]


# Cached because building large expressions takes hundreds of JVM calls.
@cache
def _parsing_expressions() -> tuple[dict[str, Column], Column, Column]:
    temp_cols = {
        "stamp": extract_file_timestamp(F.col("file_path")),
        "fields": F.split("line", " ", len(LINE_FIELDS) + 1),
    }
    typed_fields = F.struct(
        parse_timestamp_hour(F.col("stamp")).alias("hour_start"),
        F.get("fields", 0).alias("projectcode"),
        F.get("fields", 1).alias("pagename"),
        parse_integer(F.get("fields", 2)).alias("pageviews"),
        parse_integer(F.get("fields", 3)).alias("bytes"),
        F.size("fields").alias("field_count"),
    )
    reason = (
        F.when(F.isnull("hour_start"), "bad_file_name")
        .when(F.col("field_count") < len(LINE_FIELDS), "too_few_fields")
        .when(F.isnull("pageviews"), "bad_pageviews")
        .when(F.isnull("bytes"), "bad_bytes")
    )
    # Unpack with a generator so that pushed-down filters do not parse each line again.
    return temp_cols, F.inline(F.array(typed_fields)), reason


@cache
def _clean_title_column(column: str) -> Column:
    return clean_title(F.col(column))


def validate_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Add the typed fields and a rejection `reason`, which is null for valid lines.

    Empty fields are preserved, and fields after the fourth are ignored. With `strict`, the first
    invalid line fails the query instead of being assigned a reason.
    """
    temp_cols, typed_fields, reason = _parsing_expressions()
    if strict:
        error_message = F.format_string("%s in %s: %s", reason, "file_path", "line")
        reason = F.when(reason.isNotNull(), F.raise_error(error_message)).otherwise(
            reason
        )
    parsed = lines.withColumns(temp_cols).select("*", typed_fields)
    return parsed.withColumn("reason", reason).drop(*temp_cols, "field_count")


def accepted_counts(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Return one typed row per valid line, including duplicates."""
    return (
        validate_lines(lines, strict).filter(F.isnull("reason")).drop("line", "reason")
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return each invalid line with its file path and first rejection reason."""
    return (
        validate_lines(lines)
        .filter(F.isnotnull("reason"))
        .select("file_path", "line", "reason")
    )


def with_clean_titles(rows: DataFrame, column: str = "pagename") -> DataFrame:
    """Replace the raw titles in `column` with their cleaned form."""
    return rows.withColumn(column, _clean_title_column(column))


def with_period_fields(counts: DataFrame) -> DataFrame:
    """Add `year`, `month`, `day` and `hour` as zero-padded strings."""
    return counts.select("*", *Granularity.HOUR.fields(F.col("hour_start")))
