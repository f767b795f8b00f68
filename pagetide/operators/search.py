"""Look up pages by any spelling of their title, or search for them by query terms."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.numbers import SCORE_DECIMALS
from pagetide.functions.periods import Granularity
from pagetide.functions.titles import clean_title
from pagetide.operators.counts import accepted_counts, with_clean_titles
from pagetide.operators.rollups import PAGE_KEY, hourly_row_count, spelling_totals
from pagetide.operators.sharing import fence
from pagetide.operators.terms import (
    document_count,
    inverse_document_frequency,
    term_counts,
    with_tokens,
)


def page_history(lines: DataFrame, projectcode: str, title: str) -> DataFrame:
    """Return the hourly totals for one page, given any spelling of its title."""
    line = F.col("line")
    pagename = clean_title(F.lit(title))
    # Only parse lines that contain the title's first word or may percent-encode a letter or digit.
    may_match = F.lower(line).contains(F.substring_index(pagename, " ", 1))
    for high_nibble in "34567":
        may_match |= line.contains(f"%{high_nibble}")
    candidates = lines.filter(line.startswith(f"{projectcode} ") & may_match)
    counts = fence(with_clean_titles(accepted_counts(candidates)))
    history = spelling_totals(
        counts.filter(
            (F.col("projectcode") == projectcode) & (F.col("pagename") == pagename)
        ),
        Granularity.HOUR,
    )
    first_hour = F.min("period_start").over(Window.partitionBy(*PAGE_KEY))
    return history.withColumn("is_first", F.col("period_start") == first_hour)


def search_titles(daily: DataFrame, query: str, limit: int = 200) -> DataFrame:
    """Return the top pages by title TF-IDF score for `query`, which is tokenized like a title."""
    query_df = daily.sparkSession.range(1, numPartitions=1).withColumn(
        "pagename", F.lit(query)
    )
    query_terms = with_tokens(with_clean_titles(query_df)).first().tokens
    aggs = hourly_row_count().alias("documents"), F.sum("pageviews").alias("pageviews")
    pages = fence(daily.groupBy(*PAGE_KEY).agg(*aggs))
    # Only the last two letters of a stem can differ from the original word. Titles containing
    # none of the remaining prefixes cannot match, so filter them out before stemming.
    prefix_pattern = "|".join(term[:-2] for term in query_terms)
    candidates = with_tokens(pages.filter(F.col("pagename").rlike(prefix_pattern)))
    term_matches = term_counts(candidates).filter(F.col("term").isin(query_terms))
    idf = inverse_document_frequency(document_count(pages).scalar(), F.col("doc_freq"))
    # Small enough to broadcast: one row per query term.
    weights = F.broadcast(
        term_matches.groupBy("term")
        .agg(F.sum("documents").alias("doc_freq"))
        .withColumn("idf", idf)
    )
    scored = (
        term_matches.join(weights, "term")
        .groupBy(*PAGE_KEY, "pageviews")
        .agg(
            F.count("*").cast("int").alias("matched_terms"),
            F.sum(F.col("tf") * F.col("idf")).alias("score"),
        )
    )
    sort_order = [
        F.round("score", SCORE_DECIMALS).desc(),
        F.desc("pageviews"),
        *PAGE_KEY,
    ]
    result_rank = F.row_number().over(Window.orderBy(*sort_order)).alias("result_rank")
    top_results = scored.orderBy(*sort_order).limit(limit)
    return top_results.select(
        *PAGE_KEY, "matched_terms", "score", "pageviews", result_rank
    )
