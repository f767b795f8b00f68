"""Read and write page dumps as UTF-8 TSV with no header, no quoting and nulls as empty fields.

A *layout* is a comma-separated list of a line's field names, in order. Fields not in the page table
schema are ignored. If the layout has no `projectcode`, one must be supplied for each file.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, StringType, StructType

from pagetide.functions.numbers import parse_integer
from pagetide.operators.sharing import fence
from pagetide.runtime import empty_dataframe
from pagetide.sources.tables import SCHEMAS

# Layouts for a combined dump of all projects and for a single-site export.
COMBINED_LAYOUT = "page_id,projectcode,page_namespace,page_title,page_is_redirect,page_touched,page_len"
SITE_LAYOUT = (
    "page_id,page_namespace,page_title,restrictions,counter,page_is_redirect,is_new,random,"
    "page_touched,latest_revision,page_len"
)
QUARANTINE_FOLDER = "_set_aside"
_OPTIONAL_COLUMNS = ("page_touched", "page_len")


def _schema() -> StructType:
    return StructType.fromDDL(SCHEMAS["page_dump"])


def contains_delimiter() -> Column:
    """Check whether a page's values contain a tab or line break, which the format cannot escape."""
    return F.concat_ws("", "projectcode", "page_title", "page_touched").rlike(
        r"[\t\r\n]"
    )


def format_dump_line(layout: str) -> Column:
    """Serialize a row as a TSV line. The row must have a column for each field in `layout`."""
    fields = [
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in layout.split(",")
    ]
    return F.concat_ws("\t", *fields)


def write_dump_files(pages: DataFrame, location: str) -> None:
    """Write pages to a new folder as text files in the combined layout.

    Pages containing a delimiter are quarantined as Parquet in the `QUARANTINE_FOLDER` subfolder,
    which is hidden from readers of the text files.
    """
    pages.filter(~contains_delimiter()).select(
        format_dump_line(COMBINED_LAYOUT)
    ).write.text(location)
    pages.filter(contains_delimiter()).write.parquet(f"{location}/{QUARANTINE_FOLDER}")


def read_dump_files(
    spark: SparkSession, dumps: Mapping[str, str | None], layout: str
) -> DataFrame:
    """Parse each `line` into typed columns, with a rejection `reason` that is null if it is valid.

    `dumps` maps file or folder locations to a project code or None. Lines are split manually
    because the CSV reader always uses a quote character.
    """
    names, schema = layout.split(","), _schema()
    available = names if None in dumps.values() else [*names, "projectcode"]
    if missing := [name for name in schema.names if name not in available]:
        raise ValueError(f"neither the layout nor the files give {', '.join(missing)}")
    fields = F.split("line", "\t")
    reason = F.when(F.size(fields) != len(names), "wrong_field_count")
    columns = []
    for column in schema:
        raw = (
            F.get(fields, names.index(column.name))
            if column.name in names
            else F.col("code")
        )
        value = _parse_field(raw, column.dataType)
        is_invalid = value.isNull()
        if column.name in _OPTIONAL_COLUMNS:
            value = F.when(raw != "", value)
            is_invalid = is_invalid & (raw != "")
        columns.append(value.alias(column.name))
        reason = reason.when(is_invalid, f"bad_{column.name}")
    return fence(
        _lines(spark, dumps).select(
            *columns, "file_path", "line", reason.alias("reason")
        )
    )


def _lines(spark: SparkSession, dumps: Mapping[str, str | None]) -> DataFrame:
    empty = empty_dataframe(
        spark, StructType.fromDDL("file_path string, line string, code string")
    )
    text_dfs = (
        spark.read.text(location).select(
            "_metadata.file_path", "value", F.lit(projectcode)
        )
        for location, projectcode in dumps.items()
    )
    return reduce(DataFrame.union, text_dfs, empty)


def _parse_field(raw: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (StringType, BooleanType)):
        return raw.try_cast(data_type)
    return parse_integer(raw, data_type.simpleString())
