"""Cluster titles by subject using k-means on their TF-IDF vectors.

Title vectors are sparse and high-dimensional, so nearly all pairs are equidistant, and random
initialisation produces one giant cluster. Instead, each centroid is initialised from a term with
high weight in many titles, and cluster 0 starts at the origin as a catch-all. Centroids are stored
in a table keyed by term, so the vocabulary size is unbounded. Sums use fixed-point arithmetic,
which makes the result independent of task completion order. Titles stay in their `blocks`
throughout the fit.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pagetide.functions.numbers import ratio_or_zero
from pagetide.jobs.features import score_titles, write_term_weights
from pagetide.models.blocks import Block, TitleBlocks, staged_blocks
from pagetide.operators.terms import term_weights, unit_vectors
from pagetide.runtime import Save, materialize, run_concurrently, staging_area
from pagetide.sources.store import Table, TableStore

CENTROIDS = Table("cluster_centres", "term string, coordinates array<double>")

_FIXED_POINT_SCALE = 1 << 24


def _to_fixed_point(value: Column) -> Column:
    return F.rint(value * _FIXED_POINT_SCALE).cast("bigint")


def cluster_titles(
    corpus: DataFrame, store: TableStore, clusters: int = 20
) -> DataFrame:
    """Fit and store the clusters, and return each weighted title's `pageviews` and `cluster_id`.

    Iterates until the centroids match an earlier iteration, meaning the assignments have converged.
    """
    vectors = materialize(unit_vectors(term_weights(corpus), "pageviews"))

    def fit_centroids() -> DataFrame:
        return (
            store.read(CENTROIDS, [])
            if vectors.isEmpty()
            else _fit(vectors, clusters, save)
        )

    with staging_area(store.spark) as save, store.transaction() as transaction:
        run_concurrently(
            store.spark,
            lambda: transaction.replace(CENTROIDS, fit_centroids()),
            lambda: write_term_weights(transaction, corpus),
        )
    return _assign_clusters(vectors, store.read(CENTROIDS), clusters)


def assign_titles(titles: DataFrame, store: TableStore) -> DataFrame:
    """Assign a `cluster_id` to new, cleaned titles using the stored model."""
    centres = store.read(CENTROIDS)
    (clusters,) = centres.select(F.size("coordinates")).first() or (1,)
    return _assign_clusters(
        materialize(unit_vectors(score_titles(titles, store))), centres, clusters
    )


def _fit(vectors: DataFrame, clusters: int, save: Save) -> DataFrame:
    assignment_step = partial(
        _cluster_sums_from_seeds,
        seeds=_init_centroids(vectors, clusters),
        clusters=clusters,
    )
    sums, seen_checksums = None, set()
    with staged_blocks(_split_tokens_and_weights(vectors.drop("pageviews"))) as blocks:
        while True:
            sums = blocks.add_up(
                assignment_step, _summarise_centroids, clusters, save, sums
            )
            squared_norms, checksum = sums.summary[:-1], sums.summary[-1]
            if checksum in seen_checksums:
                break
            seen_checksums.add(checksum)
            assignment_step = partial(
                _cluster_sums_from_means, sizes=sums.totals, squares=squared_norms
            )
        means = F.zip_with(
            "sums", F.lit((sums.totals * _FIXED_POINT_SCALE).tolist()), ratio_or_zero
        )
        return save(blocks.by_term(sums).select("term", means.alias("coordinates")))


def _split_tokens_and_weights(vectors: DataFrame) -> DataFrame:
    columns = {"tokens": F.col("terms.term"), "weights": F.col("terms.weight")}
    return vectors.withColumns(columns).drop("terms")


def _init_centroids(vectors: DataFrame, clusters: int) -> list[Row]:
    """Seed all centroids but the first on the axes of the terms that most reduce squared error."""
    total_weight = F.sum(_to_fixed_point(F.col("weight"))) / _FIXED_POINT_SCALE
    seeds = (
        vectors.select(F.inline("terms"))
        .groupBy("term")
        .agg(total_weight.alias("total"), (total_weight / F.count("*")).alias("mean"))
        .orderBy(F.desc(F.col("total") * F.col("mean")), "term")
        .limit(clusters - 1)
    )
    return sorted(seeds.select("term", "mean").collect())


def _assign_clusters(
    vectors: DataFrame, centres: DataFrame, clusters: int
) -> DataFrame:
    """Replace `terms` with the `cluster_id` of the nearest centroid."""
    coordinates = (F.col("coordinates")[cluster] for cluster in range(clusters))
    squared_norms = (
        F.zeroifnull(F.sum(_to_fixed_point(value * value * _FIXED_POINT_SCALE)))
        for value in coordinates
    )
    find_nearest = partial(
        _nearest_centroids,
        squares=np.array(centres.agg(F.array(*squared_norms)).first()[0]),
    )
    assigned = TitleBlocks(_split_tokens_and_weights(vectors)).labelled(
        centres, clusters, find_nearest, "cluster_id"
    )
    return assigned.drop("tokens", "weights")


def _weights(block: Block) -> np.ndarray:
    return pc.list_flatten(block.titles["weights"]).to_numpy()


def _fixed_point_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply elementwise in fixed point. For vector norms up to 1, even float sums are exact."""
    return np.rint(left * right * _FIXED_POINT_SCALE**2)


def _nearest_centroids(
    block: Block, centres: np.ndarray, squares: np.ndarray
) -> np.ndarray:
    """For each title vector x, return the index of the centroid c minimising |c|^2 - 2 dot(x, c)."""
    weights = _weights(block)
    distances = np.empty((len(block.titles), len(centres)))
    for cluster, centre in enumerate(centres):
        dot_products = block.by_title(
            _fixed_point_products(weights, centre[block.places])
        )
        distances[:, cluster] = squares[cluster] - 2 * dot_products
    return distances.argmin(axis=1)


def _cluster_sums(
    block: Block, centres: np.ndarray, squares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign titles to their nearest centroid, and return each cluster's vector sum and size."""
    assignments = _nearest_centroids(block, centres, squares)
    weights = np.rint(_weights(block) * _FIXED_POINT_SCALE).astype(np.int64)
    sums = np.zeros(centres.shape, np.int64)
    np.add.at(sums, (assignments[block.owners], block.places), weights)
    return sums, np.bincount(assignments, minlength=len(centres))


def _cluster_sums_from_seeds(
    block: Block, _: None, seeds: list[Row], clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    centres = np.zeros((clusters, len(block.terms)))
    norms = np.zeros(clusters)
    for cluster, (term, mean) in enumerate(seeds, start=1):
        centres[cluster, np.asarray(pc.equal(block.terms, term))] = norms[cluster] = (
            mean
        )
    return _cluster_sums(block, centres, _fixed_point_products(norms, norms))


def _cluster_sums_from_means(
    block: Block, sums: np.ndarray, sizes: np.ndarray, squares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return _cluster_sums(block, _cluster_means(sums, sizes), squares)


def _cluster_means(sums: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return sums / (np.maximum(sizes, 1) * _FIXED_POINT_SCALE)[:, None]


def _summarise_centroids(sums: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return each centroid's partial squared norm over a subset of terms, followed by a checksum."""
    means = _cluster_means(sums, sizes)
    checksum = int.from_bytes(
        hashlib.blake2b(sums.tobytes(), digest_size=6).digest(), "big"
    )
    return np.append(
        _fixed_point_products(means, means).sum(axis=1).astype(np.int64), checksum
    )
