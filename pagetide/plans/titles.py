"""Queries for title cleaning, decoding and spelling variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.periods import Granularity
from pagetide.functions.titles import clean_title, decode_title, is_decodable
from pagetide.operators import spellings
from pagetide.operators.ranking import top_pages
from pagetide.operators.rollups import date_of
from pagetide.operators.sharing import fence
from pagetide.plans.inputs import read_counts
from pagetide.sources.tables import read_table


def clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw title to the cleaned form used for aggregation."""
    raw_titles = spellings.distinct_spellings(read_counts(spark, data_dir))
    return raw_titles.withColumn("pagename", clean_title(F.col("raw_pagename")))


def decode_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw title to the decoded Unicode form used in the page dump."""
    raw = F.col("raw_pagename")
    raw_titles = spellings.distinct_spellings(read_counts(spark, data_dir))
    return raw_titles.withColumns(
        {"page_title": decode_title(raw), "is_valid": is_decodable(raw)}
    )


def title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages merged from multiple spellings by cleaning, with the most common spelling."""
    return spellings.merged_spellings(read_counts(spark, data_dir))


def blank_title_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each project's traffic has an empty title after ASCII-only cleaning."""
    projects = read_table(spark, data_dir, "project_codes")
    return spellings.blank_titles(read_counts(spark, data_dir), projects)


def top_decoded_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly top 200 by decoded Unicode title, keeping non-Latin pages distinct."""
    monthly = spellings.decoded_totals(read_counts(spark, data_dir), Granularity.MONTH)
    return top_pages(fence(monthly)).select(
        date_of("period_start", "month_start"),
        "projectcode",
        F.col("pagename").alias("page_title"),
        "bytes",
        "pageviews",
        F.col("period_rank").alias("month_rank"),
    )
