"""Resolve redirects, attribute their views to target pages, and group page aliases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions.numbers import sum_where
from pagetide.functions.titles import clean_title
from pagetide.operators.graph import connected_components, resolve_pointers
from pagetide.operators.matching import TITLE_KEY, monthly_page_views
from pagetide.operators.rollups import PAGE_KEY
from pagetide.operators.sharing import fence, join_lookup

ARTICLE_NAMESPACE = 0


def redirect_edges(dump: DataFrame, redirects: DataFrame) -> DataFrame:
    """Return an edge from each redirect (`node`) to its `target` page ID, null if unmatched."""
    sources = (
        dump.select("page_id", "projectcode")
        .join(redirects, "page_id")
        .select(
            F.col("page_id").alias("node"),
            "projectcode",
            F.col("target_title").alias("page_title"),
        )
    )
    targets = dump.groupBy(*TITLE_KEY).agg(F.max("page_id").alias("target"))
    return join_lookup(sources, targets, TITLE_KEY, "left").select("node", "target")


def resolve_redirect_targets(dump: DataFrame, redirects: DataFrame) -> DataFrame:
    """Return each redirect's `status`, plus its `final_page_id` and `hops` if it is `resolved`."""
    is_resolved = F.col("ended") & F.isnotnull("target")
    status = (
        F.when(is_resolved, "resolved").when(F.col("ended"), "broken").otherwise("loop")
    )
    return resolve_pointers(redirect_edges(dump, redirects)).select(
        F.col("node").alias("page_id"),
        status.alias("status"),
        F.when(is_resolved, F.col("target")).alias("final_page_id"),
        F.when(is_resolved, F.col("hops")).cast("int").alias("hops"),
    )


def article_views(
    counts: DataFrame, dump: DataFrame, redirects: DataFrame
) -> DataFrame:
    """Return monthly views per article, including views attributed through redirects.

    Views of broken and circular redirects have no target page and are excluded.
    """
    views = monthly_page_views(counts, dump.select(*TITLE_KEY, "page_id"))
    is_redirected = F.col("status") == "resolved"
    attributed_views = (
        join_lookup(
            views, resolve_redirect_targets(dump, redirects), ["page_id"], "left"
        )
        .filter(F.isnull("status") | is_redirected)
        .groupBy("month_start", F.coalesce("final_page_id", "page_id").alias("page_id"))
        .agg(
            F.sum("pageviews").alias("pageviews"),
            sum_where(is_redirected, "pageviews").alias("redirected_pageviews"),
        )
    )
    articles = dump.filter(F.col("page_namespace") == ARTICLE_NAMESPACE)
    return attributed_views.join(articles, "page_id").select(
        "month_start", "page_id", *TITLE_KEY, "pageviews", "redirected_pageviews"
    )


def alias_groups(dump: DataFrame, redirects: DataFrame) -> DataFrame:
    """Group pages that are linked by redirects or share a non-empty cleaned title."""
    cleaned_pages = fence(
        dump.select(
            "page_id", "projectcode", clean_title(F.col("page_title")).alias("pagename")
        )
    ).filter(F.col("pagename") != "")
    # Link pages that share a title to their lowest page ID only, rather than pairwise.
    title_stats = cleaned_pages.groupBy(*PAGE_KEY).agg(
        F.min("page_id").alias("first"), F.count("*").alias("pages")
    )
    title_edges = join_lookup(
        cleaned_pages, title_stats.filter(F.col("pages") > 1), PAGE_KEY
    ).select("page_id", "first")
    edges = redirect_edges(dump, redirects).union(title_edges).toDF("node", "other")

    components = connected_components(edges)
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    members = join_lookup(components, groups, ["component"]).withColumnRenamed(
        "node", "page_id"
    )
    return dump.join(members, "page_id", "left").select(
        "page_id",
        "projectcode",
        F.coalesce("group_id", "page_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
