"""Publish title tokens and TF-IDF features for the hourly totals."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from pagetide.functions.periods import Granularity
from pagetide.operators.hashing import fit_hashed_tfidf
from pagetide.operators.ranking import TOP_RANKS, top_hourly_pages
from pagetide.operators.terms import (
    document_count,
    document_frequencies,
    inverse_document_frequency,
    term_counts,
    title_corpus,
    with_tokens,
)
from pagetide.runtime import run_concurrently, staging_area
from pagetide.sources.csv_files import write_top_list
from pagetide.sources.store import Table, TableStore, Transaction

_PAGE_HOUR_FIELDS = {
    "period_start": TimestampNTZType(),
    "projectcode": StringType(),
    "pagename": StringType(),
    "bytes": LongType(),
    "pageviews": LongType(),
}


def _build_feature_schema(**columns: DataType) -> StructType:
    columns |= dict.fromkeys(["raw_tokens", "tokens"], ArrayType(StringType()))
    columns |= dict.fromkeys(["raw_features", "features"], VectorUDT())
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TOP_FEATURES = Table(
    "hourly_features",
    _build_feature_schema(**_PAGE_HOUR_FIELDS, period_rank=IntegerType()),
)
ALL_FEATURES = Table("hourly_vectors", _build_feature_schema(**_PAGE_HOUR_FIELDS))
TITLE_FEATURES = Table("title_vectors", _build_feature_schema(pagename=StringType()))
FLAT_FEATURES_FOLDER = "hourly_tokens"

TERM_FREQUENCIES = Table("term_frequencies", "term string, doc_freq bigint")
DOCUMENT_COUNT = Table("document_count", "doc_count bigint")


def write_top_features(
    transaction: Transaction, ranked_pages: DataFrame, corpus: DataFrame
) -> None:
    """Write the hourly top pages with their tokens and TF-IDF vectors, fitted on the full `corpus`.

    Vectors are computed only for the rows in `ranked_pages`.
    """
    tokenized = ranked_pages.join(corpus, "pagename")
    transaction.replace(TOP_FEATURES, fit_hashed_tfidf(corpus).transform(tokenized))


def publish_all_features(hourly_totals: DataFrame, store: TableStore) -> DataFrame:
    """Publish every hourly row with its tokens and vectors, partitioned by month.

    Vectors are computed once per title and also written to a per-title table, which is returned.
    """
    with staging_area(store.spark) as materialize, store.transaction() as transaction:
        hourly_totals = materialize(hourly_totals)
        corpus = title_corpus(hourly_totals, materialize)
        transaction.replace(TITLE_FEATURES, fit_hashed_tfidf(corpus).transform(corpus))
        features = hourly_totals.join(transaction.read(TITLE_FEATURES), "pagename")
        month = Granularity.MONTH.label(F.col("period_start"))
        existing_periods = transaction.periods(ALL_FEATURES)
        transaction.replace_periods(
            ALL_FEATURES, features, month, existing_periods, rebalance=False
        )
    return store.read(TITLE_FEATURES)


def write_flat_features(store: TableStore) -> None:
    """Export the stored top features to CSV, with space-separated tokens and no vector columns."""
    features = store.read(TOP_FEATURES).drop("raw_features", "features")
    features = features.withColumns(
        {name: F.concat_ws(" ", name) for name in ("raw_tokens", "tokens")}
    )
    write_top_list(features, Granularity.HOUR, store.root / FLAT_FEATURES_FOLDER)


def publish_hourly_features(
    hourly_totals: DataFrame, store: TableStore, rank_limit: int = TOP_RANKS
) -> DataFrame:
    """Publish each hour's top pages with their features, as Parquet and as a flat CSV file.

    IDF weights are fitted on all `hourly_totals`, before applying `rank_limit`. Returns the stored rows.
    """
    with staging_area(store.spark) as materialize, store.transaction() as transaction:
        hourly_totals = materialize(hourly_totals)
        ranked_pages = top_hourly_pages(hourly_totals, rank_limit)
        write_top_features(
            transaction, ranked_pages, title_corpus(hourly_totals, materialize)
        )
    write_flat_features(store)
    return store.read(TOP_FEATURES)


def write_term_weights(transaction: Transaction, corpus: DataFrame) -> None:
    """Compute document frequencies for a corpus and store them for `score_titles`."""
    run_concurrently(
        transaction.spark,
        lambda: transaction.replace(TERM_FREQUENCIES, document_frequencies(corpus)),
        lambda: transaction.replace(DOCUMENT_COUNT, document_count(corpus)),
    )


def score_titles(titles: DataFrame, store: TableStore) -> DataFrame:
    """Compute per-term TF-IDF weights for cleaned titles using only stored document frequencies."""
    snapshot = store.snapshot()
    terms = term_counts(with_tokens(titles))
    idf = inverse_document_frequency(
        snapshot.read(DOCUMENT_COUNT).scalar(), F.col("doc_freq")
    )
    return (
        terms.join(snapshot.read(TERM_FREQUENCIES), "term", "left")
        .fillna(0, ["doc_freq"])
        .select(
            "pagename", "term", "tf", "doc_freq", (F.col("tf") * idf).alias("weight")
        )
    )
