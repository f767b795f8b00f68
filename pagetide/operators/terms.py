"""Tokenize titles and compute per-term TF-IDF weights.

A document is one row of the hourly totals. Its tokens depend only on its title, so processing uses
a corpus deduplicated by title, with the columns `pagename`, `documents` (the number of documents
with that title), `raw_tokens` and `tokens`.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.numbers import array_sum
from pagetide.functions.stemming import stem
from pagetide.functions.tokens import (
    ENGLISH_STOP_WORDS,
    tokenize_and_stem,
    tokenize_title,
    remove_stop_words,
)
from pagetide.operators.rollups import PAGE_KEY, hourly_row_count
from pagetide.operators.sharing import (
    fence,
    repartition_and_group,
    join_lookup,
    repartition_with_task_id,
    task_count,
)
from pagetide.runtime import Save, materialize

# Never a real token. It is appended to every document, so its frequency is the document count.
_SENTINEL_TOKEN = " "
# About 250,000 compressed lines. Each task holds their pages and those pages' distinct terms.
_DOCUMENT_TASK_BYTES = 6 << 20


@cache
def _token_columns(stop_words: tuple[str, ...]) -> tuple[Column, Column]:
    return tokenize_and_stem(F.col("pagename")), remove_stop_words(
        F.col("raw_tokens"), stop_words
    )


def with_tokens(
    titles: DataFrame, stop_words: Sequence[str] = ENGLISH_STOP_WORDS
) -> DataFrame:
    """Add `raw_tokens` (all stems of the cleaned `pagename`) and `tokens` (stop words removed)."""
    raw_tokens, tokens = _token_columns(tuple(stop_words))
    return titles.withColumn("raw_tokens", raw_tokens).withColumn("tokens", tokens)


def vocabulary(titles: DataFrame) -> DataFrame:
    """Return each distinct word with its stem and the number of titles containing it."""
    return (
        titles.select(
            F.explode(F.array_distinct(tokenize_title(F.col("pagename")))).alias("word")
        )
        .groupBy("word")
        .agg(F.count("*").alias("titles"))
        .select("word", stem(F.col("word")).alias("stem"), "titles")
    )


def _title_documents(hourly: DataFrame, *group_cols: str) -> DataFrame:
    return hourly.groupBy(*group_cols, "pagename").agg(F.count("*").alias("documents"))


def title_corpus(hourly: DataFrame, save: Save = materialize) -> DataFrame:
    """Build the corpus from hourly totals and save it, since fitting and scoring both read it."""
    return save(with_tokens(_title_documents(hourly)))


def title_totals(daily: DataFrame) -> DataFrame:
    """Aggregate `documents` and `pageviews` by title from `rollups.daily_views`."""
    aggs = hourly_row_count().alias("documents"), F.sum("pageviews").alias("pageviews")
    return daily.groupBy("pagename").agg(*aggs)


def build_corpus_from_daily(daily: DataFrame, save: Save = materialize) -> DataFrame:
    """Build and save the corpus from `rollups.daily_views`, including `pageviews` per title."""
    return save(with_tokens(title_totals(daily)))


def term_counts(titles: DataFrame) -> DataFrame:
    """Explode each row's tokens into one row per distinct `term`, with its term frequency `tf`."""
    other_tokens = F.array_remove("tokens", F.col("term"))
    return (
        titles.withColumn("term", F.explode(F.array_distinct("tokens")))
        .withColumn("tf", F.size("tokens") - F.size(other_tokens))
        .drop("raw_tokens", "tokens")
    )


def document_count(corpus: DataFrame) -> DataFrame:
    """Return a single row with the total `doc_count`, including documents with no tokens."""
    return corpus.agg(F.coalesce(F.sum("documents"), F.lit(0)).alias("doc_count"))


def document_frequencies(corpus: DataFrame) -> DataFrame:
    """Count the documents containing each `term` as `doc_freq`."""
    return term_counts(corpus).groupBy("term").agg(F.sum("documents").alias("doc_freq"))


def inverse_document_frequency(doc_count: Column, doc_freq: Column) -> Column:
    """Compute the smoothed inverse document frequency using the Spark ML formula."""
    return F.ln((doc_count + 1) / (doc_freq + 1))


def _with_sentinel_token(corpus: DataFrame) -> DataFrame:
    return corpus.withColumn(
        "tokens", F.array_append(F.coalesce("tokens", F.array()), _SENTINEL_TOKEN)
    )


def fit_idf(corpus: DataFrame, marked: bool = False) -> DataFrame:
    """Compute `doc_freq`, `doc_count` and `idf` for each `term` in one pass over the corpus.

    Documents are counted using a sentinel token. Set `marked` if the corpus already includes it.
    """
    frequencies = fence(
        document_frequencies(corpus if marked else _with_sentinel_token(corpus))
    )
    is_sentinel = F.col("term") == _SENTINEL_TOKEN
    sentinel_freq = frequencies.filter(is_sentinel).withColumnRenamed(
        "doc_freq", "documents"
    )
    return (
        frequencies.filter(~is_sentinel)
        .withColumn("doc_count", document_count(sentinel_freq).scalar())
        .withColumn(
            "idf", inverse_document_frequency(F.col("doc_count"), F.col("doc_freq"))
        )
    )


def term_weights(corpus: DataFrame, marked: bool = False) -> DataFrame:
    """Compute `tf`, `doc_freq` and the TF-IDF `weight` for each title and term in the corpus."""
    joined = join_lookup(
        term_counts(corpus), fit_idf(corpus, marked).drop("doc_count"), ["term"]
    )
    return joined.withColumn("weight", F.col("tf") * F.col("idf")).drop("idf")


def l2_norm(terms: Column) -> Column:
    """Compute the L2 norm of the `weight` fields in an array of structs."""
    return F.sqrt(
        array_sum(F.transform(terms, lambda entry: entry.weight * entry.weight))
    )


def unit_vectors(weights: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Collect each title's term weights into an L2-normalized `terms` vector.

    Terms are sorted by ascending document frequency. Titles with no positive weight are dropped.
    """
    sorted_terms = F.sort_array(F.collect_list(F.struct("doc_freq", "term", "weight")))

    def normalize(entry: Column) -> Column:
        return F.struct(
            entry.term.alias("term"), (entry.weight / F.col("length")).alias("weight")
        )

    vectors = fence(
        repartition_and_group(
            weights.filter(F.col("weight") > 0), "pagename", *passthrough_cols
        )
        .agg(sorted_terms.alias("terms"))
        .withColumn("length", l2_norm(F.col("terms")))
    )
    return vectors.select(
        "pagename", *passthrough_cols, F.transform("terms", normalize).alias("terms")
    )


def _idf_by_task(corpus: DataFrame) -> DataFrame:
    """Compute the corpus-wide `idf` of each `term`, replicated for each `task` containing it."""
    total_documents = F.sum("documents").alias("documents")
    task_terms = (
        term_counts(_with_sentinel_token(corpus))
        .groupBy("task", "term")
        .agg(total_documents)
    )
    terms = fence(
        repartition_and_group(task_terms, "term").agg(
            total_documents, F.collect_list("task").alias("tasks")
        )
    )
    # With a single token per row, TF is 1 and the weight equals the IDF.
    weights = term_weights(terms.withColumn("tokens", F.array("term")), marked=True)
    return weights.select(
        F.explode("tasks").alias("task"), "term", F.col("weight").alias("idf")
    )


def weighted_documents(hourly: DataFrame) -> DataFrame:
    """Explode each hourly row into one row per title `term`, with `tf` and the TF-IDF `weight`.

    Rows are shuffled once by page, and each partition receives the IDF of only its own terms.
    A page has at most one row per hour, so frequent titles and terms cannot cause skew. Nothing is
    written or broadcast. Two branches read `hourly`, so materialize it or apply `fence` first.
    """
    num_tasks = task_count(hourly, _DOCUMENT_TASK_BYTES)
    partitioned = repartition_with_task_id(hourly, PAGE_KEY, num_tasks)
    idf = _idf_by_task(with_tokens(_title_documents(partitioned, "task")))
    # Collect each page's hourly rows into an array to avoid stemming its title once per hour.
    hour_struct = F.struct(*(name for name in hourly.columns if name not in PAGE_KEY))
    pages = partitioned.groupBy("task", *PAGE_KEY).agg(
        F.collect_list(hour_struct).alias("hours")
    )
    return (
        term_counts(with_tokens(pages))
        .join(
            idf.repartitionById(num_tasks, "task").hint("shuffle_hash"),
            ["task", "term"],
        )
        .select("*", F.inline("hours"))
        .select(
            *hourly.columns, "term", "tf", (F.col("tf") * F.col("idf")).alias("weight")
        )
    )


def daily_term_views(daily: DataFrame) -> DataFrame:
    """Sum `pageviews` and count the `pages` containing each `term`, per day.

    Each title's rows are collected into an array (at most one entry per day) to stem it only once.
    """
    title_days = daily.groupBy("pagename", "view_date").agg(
        F.sum("pageviews").alias("pageviews"), F.count("*").alias("pages")
    )
    days = F.collect_list(F.struct("view_date", "pageviews", "pages")).alias("days")
    return (
        term_counts(
            with_tokens(repartition_and_group(title_days, "pagename").agg(days))
        )
        .select("term", F.inline("days"))
        .groupBy("view_date", "term")
        .agg(F.sum("pageviews").alias("pageviews"), F.sum("pages").alias("pages"))
    )
