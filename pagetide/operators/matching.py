"""Match requested titles to the page dump.

Views are pre-aggregated by raw title before decoding and joining, so even a popular page
contributes only a few rows to the join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions.numbers import sum_where
from pagetide.functions.titles import decode_title
from pagetide.operators.ranking import with_dense_rank, top_n_per_group
from pagetide.operators.rollups import PAGE_KEY, date_of
from pagetide.operators.sharing import join_lookup

TITLE_KEY = ["projectcode", "page_title"]


def deduplicate_pages(dump: DataFrame) -> DataFrame:
    """Keep the most recently created page (highest `page_id`) for each project and title."""
    return top_n_per_group(dump, TITLE_KEY, [F.desc("page_id")], "age", 1).drop("age")


def decoded_views(counts: DataFrame, period_cols: Sequence[str] = ()) -> DataFrame:
    """Sum `pageviews` by `period_cols`, project and raw title, and add the decoded `page_title`."""
    return (
        counts.groupBy(*period_cols, *PAGE_KEY).agg(
            F.sum("pageviews").alias("pageviews")
        )
        # Decode in a generator so that filters inferred from joins do not repeat it per input line.
        .withColumn("page_title", F.explode(F.array(decode_title(F.col("pagename")))))
    )


def title_views(counts: DataFrame) -> DataFrame:
    """Return total `pageviews` and the number of raw `spellings` per project and decoded title."""
    return (
        decoded_views(counts)
        .groupBy(*TITLE_KEY)
        .agg(F.sum("pageviews").alias("pageviews"), F.count("*").alias("spellings"))
    )


def matched_titles(counts: DataFrame, dump: DataFrame) -> DataFrame:
    """Return each requested title with its views and its matching page in the dump, if any."""
    joined = title_views(counts).join(deduplicate_pages(dump), TITLE_KEY, "left")
    return joined.select(
        *TITLE_KEY,
        "page_id",
        "page_namespace",
        "page_is_redirect",
        "pageviews",
        "spellings"
    )


def monthly_page_views(counts: DataFrame, dump: DataFrame) -> DataFrame:
    """Sum views by `month_start` and raw title, and inner join them to the matching pages."""
    monthly = counts.withColumn(
        "month_start", F.trunc(F.col("hour_start").cast("date"), "month")
    )
    return join_lookup(
        decoded_views(monthly, ["month_start"]), deduplicate_pages(dump), TITLE_KEY
    )


def namespace_views(counts: DataFrame, dump: DataFrame) -> DataFrame:
    """Return monthly views and distinct viewed pages per project and namespace."""
    pages = dump.select(*TITLE_KEY, "page_id", "page_namespace", "page_is_redirect")
    return (
        monthly_page_views(counts, pages)
        .groupBy("month_start", "projectcode", "page_namespace")
        .agg(
            F.sum("pageviews").alias("pageviews"),
            F.count_distinct("page_id").alias("pages"),
            sum_where(F.col("page_is_redirect"), "pageviews").alias(
                "redirect_pageviews"
            ),
        )
    )


def missing_titles(titles: DataFrame, dump: DataFrame) -> DataFrame:
    """Return rows whose non-empty `page_title` matches no page in their project."""
    return titles.filter(F.col("page_title") != "").join(dump, TITLE_KEY, "left_anti")


def top_missing_titles(
    counts: DataFrame, dump: DataFrame, limit: int = 25
) -> DataFrame:
    """Return each project's most requested titles with no matching page, including ties."""
    titles = (
        decoded_views(counts.select("*", date_of("hour_start")), ["view_date"])
        .groupBy(*TITLE_KEY)
        .agg(
            F.sum("pageviews").alias("pageviews"),
            F.count_distinct("view_date").alias("days_requested"),
        )
    )
    return with_dense_rank(
        missing_titles(titles, dump), ["projectcode"], "wanted_rank", limit
    )


def unrequested_pages(counts: DataFrame, dump: DataFrame) -> DataFrame:
    """Return pages in the dump whose title never appears in `counts`."""
    return dump.join(
        decoded_views(counts).select(*TITLE_KEY).distinct(), TITLE_KEY, "left_anti"
    )
