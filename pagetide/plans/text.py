"""Text queries over titles: stemming, tokenization, TF-IDF, search and similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.periods import Granularity
from pagetide.jobs import features
from pagetide.operators import hashing, terms
from pagetide.operators.ranking import top_pages
from pagetide.operators.rollups import PAGE_KEY
from pagetide.operators.search import search_titles
from pagetide.operators.sharing import fence
from pagetide.operators.similarity import nearest_titles
from pagetide.operators.spellings import distinct_titles
from pagetide.plans.inputs import open_store, read_counts, read_daily_views, read_totals
from pagetide.runtime import materialize, materialize_together, staging_area


def _read_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_totals(spark, data_dir, Granularity.HOUR)


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title word with its Porter stem and the number of titles containing it."""
    return terms.vocabulary(distinct_titles(read_counts(spark, data_dir)))


def title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stemmed tokens of each cleaned title, before and after stop word removal."""
    return terms.with_tokens(distinct_titles(read_counts(spark, data_dir)))


def term_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's document frequency and IDF, treating hourly page rows as documents."""
    return terms.fit_idf(
        terms.with_tokens(terms.title_totals(read_daily_views(spark, data_dir)))
    )


def tfidf_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each term in each hourly page row."""
    hourly = fence(
        _read_hourly_totals(spark, data_dir).select("period_start", *PAGE_KEY)
    )
    weighted = terms.weighted_documents(hourly)
    return weighted.select(
        F.col("period_start").alias("hour_start"), *PAGE_KEY, "term", "tf", "weight"
    )


def tfidf_hashed(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Store hashed count and TF-IDF vectors for all hourly rows, and return weights per title."""
    titles = features.publish_all_features(
        _read_hourly_totals(spark, data_dir), open_store(spark, keep_in)
    )
    return hashing.weights_by_term(titles)


def hourly_features_job(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Write the hourly top 200 with tokens and hashed TF-IDF to Parquet and CSV, and return it."""
    store = open_store(spark, keep_in)
    return features.publish_hourly_features(
        _read_hourly_totals(spark, data_dir), store
    ).select(
        F.col("period_start").alias("hour_start"),
        *PAGE_KEY,
        "pageviews",
        "bytes",
        F.col("period_rank").alias("hour_rank"),
        "raw_tokens",
        "tokens",
        hashing.bucket_indices("raw_features").alias("feature_indices"),
        hashing.values("raw_features").cast("array<int>").alias("feature_counts"),
        hashing.values("features").alias("feature_weights"),
    )


def tfidf_score_new_day(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Score the latest day's titles using IDF weights fitted on the preceding days."""
    store = open_store(spark, keep_in)
    with staging_area(spark) as save, store.transaction() as transaction:
        daily = save(read_daily_views(spark, data_dir))
        is_latest_day = F.col("view_date") == daily.agg(F.max("view_date")).scalar()
        features.write_term_weights(
            transaction,
            terms.build_corpus_from_daily(daily.filter(~is_latest_day), save),
        )
        titles = materialize(daily.filter(is_latest_day).select("pagename").distinct())
    return features.score_titles(titles, store)


def top_terms_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title terms in each day's top 200 ranks, based on the views of their pages."""
    term_views = terms.daily_term_views(read_daily_views(spark, data_dir))
    return top_pages(fence(term_views), period="view_date", name="term_rank")


def title_search(
    spark: SparkSession, data_dir: str, query: str = "Floating_lanterns+of_the_Harbor"
) -> DataFrame:
    """Return the 200 pages whose titles best match the stemmed terms of `query`."""
    return search_titles(read_daily_views(spark, data_dir), query)


def similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar titles by TF-IDF for each title in a monthly top list."""
    month = Granularity.MONTH.start(F.col("view_date")).alias("period_start")
    daily = read_daily_views(spark, data_dir)
    monthly = fence(
        daily.groupBy(month, *PAGE_KEY).agg(F.sum("pageviews").alias("pageviews"))
    )
    titles = terms.build_corpus_from_daily(daily, save=lambda df: df)
    corpus, top_titles = materialize_together(
        titles.select("pagename", "documents", "tokens"),
        top_pages(monthly).select("pagename"),
    )
    # Materialize the top titles separately so the join is planned with accurate size statistics.
    return nearest_titles(terms.term_weights(corpus), materialize(top_titles))
