"""Queries over the page dump and its redirects."""

from pyspark.sql import DataFrame, SparkSession

from pagetide.operators import matching, redirects, typos
from pagetide.operators.ranking import top_pages
from pagetide.operators.sharing import fence
from pagetide.plans.inputs import read_counts
from pagetide.sources.tables import read_table


def _read_counts_and_dump(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_counts(spark, data_dir), read_table(spark, data_dir, "page_dump")


def _read_dump_and_redirects(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "page_dump"), read_table(
        spark, data_dir, "page_redirects"
    )


def match_titles_to_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each requested title and return it with its views and matching page ID, if any."""
    return matching.matched_titles(*_read_counts_and_dump(spark, data_dir))


def namespace_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly views by project and namespace (articles, talk, images, etc.)."""
    return matching.namespace_views(*_read_counts_and_dump(spark, data_dir))


def most_wanted_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's 25 most requested titles that have no matching page."""
    return matching.top_missing_titles(*_read_counts_and_dump(spark, data_dir))


def unviewed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages in the dump that have no requests anywhere in the archive."""
    return matching.unrequested_pages(*_read_counts_and_dump(spark, data_dir)).select(
        "page_id",
        "projectcode",
        "page_namespace",
        "page_title",
        "page_is_redirect",
        "page_len",
    )


def suggest_titles_for_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for unmatched titles from the pages at edit distance 1."""
    counts, dump = _read_counts_and_dump(spark, data_dir)
    unmatched = matching.missing_titles(
        matching.title_views(counts).drop("spellings"), dump
    )
    return typos.suggest_titles(unmatched, dump)


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirect to its final target, or flag it as broken or cyclic."""
    dump, page_redirects = _read_dump_and_redirects(spark, data_dir)
    resolved = redirects.resolve_redirect_targets(dump, page_redirects)
    return dump.select("page_id", "projectcode").join(resolved, "page_id")


def top_pages_redirects_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly top 200 articles, attributing redirect views to their targets."""
    counts = read_counts(spark, data_dir)
    views = redirects.article_views(counts, *_read_dump_and_redirects(spark, data_dir))
    return top_pages(fence(views), period="month_start", name="month_rank")


def page_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pages that are linked by redirects or whose titles collide after cleaning."""
    return redirects.alias_groups(*_read_dump_and_redirects(spark, data_dir))
