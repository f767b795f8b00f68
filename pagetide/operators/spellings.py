"""Report how cleaning and decoding affect requested titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions.numbers import argmax_label, sum_where
from pagetide.functions.periods import Granularity
from pagetide.functions.titles import clean_title, decode_title
from pagetide.operators.rollups import PAGE_KEY, combine, spelling_totals
from pagetide.operators.sharing import join_lookup


def distinct_spellings(counts: DataFrame) -> DataFrame:
    """Return the distinct raw titles as `raw_pagename`."""
    return counts.select(F.col("pagename").alias("raw_pagename")).distinct()


def distinct_titles(counts: DataFrame) -> DataFrame:
    """Return the distinct cleaned titles as `pagename`, cleaning each spelling only once."""
    cleaned_title = clean_title(F.col("raw_pagename")).alias("pagename")
    return distinct_spellings(counts).select(cleaned_title).distinct()


def _spelling_views(counts: DataFrame) -> DataFrame:
    return (
        counts.groupBy("projectcode", F.col("pagename").alias("spelling"))
        .agg(F.sum("pageviews").alias("views"))
        .withColumn("pagename", clean_title(F.col("spelling")))
    )


def merged_spellings(counts: DataFrame) -> DataFrame:
    """Find pages requested under multiple spellings, with the most viewed spelling of each."""
    return (
        _spelling_views(counts)
        .groupBy(*PAGE_KEY)
        .agg(
            F.count("*").alias("spellings"),
            F.sum("views").alias("pageviews"),
            argmax_label("spelling", "views").alias("top_spelling"),
            F.max("views").alias("top_spelling_pageviews"),
        )
        .filter(F.col("spellings") > 1)
    )


def blank_titles(counts: DataFrame, projects: DataFrame) -> DataFrame:
    """Compute each project's traffic for titles that are empty after cleaning."""
    is_blank = F.col("pagename") == ""
    blank_stats = (
        _spelling_views(counts)
        .groupBy("projectcode")
        .agg(
            F.sum("views").alias("pageviews"),
            sum_where(is_blank, "views").alias("blank_pageviews"),
            F.count_if(is_blank).alias("blank_spellings"),
        )
    )
    return join_lookup(blank_stats, projects, ["projectcode"], "left").select(
        "projectcode",
        "script",
        "pageviews",
        "blank_pageviews",
        "blank_spellings",
        F.try_divide("blank_pageviews", "pageviews").alias("blank_share"),
    )


def decoded_totals(counts: DataFrame, granularity: Granularity) -> DataFrame:
    """Aggregate totals by decoded Unicode `pagename`, with spaces replaced by underscores."""
    decoded_title = F.replace(decode_title(F.col("pagename")), F.lit(" "), F.lit("_"))
    return combine(
        spelling_totals(counts, granularity).withColumn("pagename", decoded_title)
    )
