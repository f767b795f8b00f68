"""Toxicity scoring with two language models, trained on toxic and non-toxic texts.

The score increases with the difference between a text's per-token log-likelihoods under the two
Kneser-Ney models. Each lowercased word is predicted in two steps: its five-byte stem, then the
full word. Rare word forms therefore share the statistics of their stem, in any language.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.llm.arrays import (
    lengths_to_offsets,
    read_integers,
    offsets_to_row_indices,
    find_run_starts,
)
from pagetide.llm.documents import select_id_and_text, sanitize_text
from pagetide.llm.kneser_ney import TEXT_START, ClassModels
from pagetide.llm.words import ASCII_PUNCTUATION_TRANSLATION, Words, build_shingle_sets
from pagetide.llm.workers import make_arrow_udf, map_batches
from pagetide.operators.sharing import broadcast_if_small, join_lookup
from pagetide.runtime import staging_area

THRESHOLD = 0.5
_STEM_BYTES = 5
_SKETCH_SHINGLES = 16
_ANY_TOKEN = -1
_COUNTS_SCHEMA = "previous bigint, token bigint, documents bigint, marked bigint"


@dataclass(frozen=True)
class ToxicityModel:
    """Two language models and a logistic calibration that maps their margin to a score."""

    spark: SparkSession
    models: Broadcast
    slope: float = 0.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        examples_per_class: int = 10_000,
        model_entries: int = 500_000,
    ) -> "ToxicityModel":
        """Train on the documents listed in `labels` (`doc_id`, `toxic` 0 or 1).

        Up to `examples_per_class` documents per class are sampled by id hash. Their full texts are
        used, with near-duplicates removed. The models keep the `model_entries` most frequent
        tokens and as many bigrams. Null ids and labels are skipped. With no toxic examples (e.g.
        empty input), the model classifies every text as non-toxic.
        """
        spark = docs.sparkSession
        with staging_area(spark) as save:
            examples = save(_select_training_examples(docs, labels, examples_per_class))
            examples = save(_deduplicate_examples(examples).select("text", "toxic"))
            counts = map_batches(examples, _count_documents, _COUNTS_SCHEMA).groupBy(
                "previous", "token"
            )
            counts = save(
                counts.agg(*(F.sum(c).alias(c) for c in ("documents", "marked")))
            )
            models = spark.sparkContext.broadcast(
                _fit_class_models(counts, model_entries)
            )
            margin = cls(spark, models).assess("text")["margin"]
            scored = examples.select(margin, "toxic").toArrow()
        return cls(
            spark, models, *_fit_logistic(scored[0].to_numpy(), scored[1].to_numpy())
        )

    def assess(self, text: Column | str) -> Column:
        """Return a struct of the `toxic` and `ordinary` log-likelihoods, `margin` and `score`.

        All four fields are 0 for a text that is null or has no words. Texts are never truncated.
        No other column is read, and duplicate rows get identical results.
        """
        models = self.models
        slope = self.slope
        intercept = self.intercept
        fields = ["toxic", "ordinary", "margin", "score"]

        def score_batch(texts: pa.Array) -> pa.StructArray:
            tokens, offsets = _tokenize(texts)
            ordinary, toxic = models.value.mean_log_likelihoods(tokens, offsets)
            score = _sigmoid(slope * (toxic - ordinary) + intercept) * (
                np.diff(offsets) > 0
            )
            return pa.StructArray.from_arrays(
                [toxic, ordinary, toxic - ordinary, score], fields
            )

        result_type = ", ".join(f"{name} double" for name in fields)
        return make_arrow_udf(self.spark, score_batch, result_type)(sanitize_text(text))

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Return the rows whose `text` scores strictly below the threshold, unmodified."""
        return docs.filter(self.assess("text")["score"] < THRESHOLD)


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, per_class: int
) -> DataFrame:
    labels = labels.select("doc_id", F.col("toxic").cast("int")).dropna()
    class_samples = (
        labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(per_class)
        for label in (0, 1)
    )
    sampled_labels = broadcast_if_small(
        reduce(DataFrame.union, class_samples), 2 * per_class
    )
    return select_id_and_text(docs).join(sampled_labels, "doc_id").distinct()


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates of earlier examples, using bottom-k sketches of their shingles.

    Otherwise every word of a heavily duplicated text would look like a strong class predictor.
    """

    def build_sketches(texts: pa.Array) -> pa.ListArray:
        sketches = [
            hashes[:_SKETCH_SHINGLES].view(np.int64)
            for hashes in build_shingle_sets(texts, 3)
        ]
        return pa.array(sketches, pa.list_(pa.int64()))

    sketch = make_arrow_udf(examples.sparkSession, build_sketches, "array<bigint>")(
        "text"
    )
    shingles = examples.select("doc_id", "toxic", F.explode(sketch).alias("shingle"))
    first_seen = shingles.groupBy("toxic", "shingle").agg(
        F.min("doc_id").alias("first")
    )
    overlap_ratio = F.avg((F.col("first") < F.col("doc_id")).cast("int")).alias(
        "repeated"
    )
    overlaps = (
        join_lookup(shingles, first_seen, ["toxic", "shingle"])
        .groupBy("doc_id")
        .agg(overlap_ratio)
    )
    return examples.join(
        overlaps.filter(F.col("repeated") > 0.5), "doc_id", "left_anti"
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Emit each word's stem bytes as an integer, then its hash if it is longer than the stem."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    words = Words.split(normalized, ASCII_PUNCTUATION_TRANSLATION)
    stems = read_integers(
        words.data, words.starts, np.minimum(words.sizes, _STEM_BYTES)
    )
    token_offsets = lengths_to_offsets(1 + (words.sizes > _STEM_BYTES))
    tokens = np.empty(token_offsets[-1], np.uint64)
    tokens[token_offsets[1:] - 1] = words.hashes()
    tokens[token_offsets[:-1]] = stems
    return tokens.view(np.int64), token_offsets[words.offsets]


def _count_documents(texts: pa.Array, labels: pa.Array) -> tuple:
    """Compute the document frequency of each bigram and unigram (keyed by `_ANY_TOKEN`).

    Using document frequency stops a word repeated within one text from skewing the model.
    """
    tokens, offsets = _tokenize(texts)
    encoded = pa.array(
        np.concatenate([[_ANY_TOKEN, TEXT_START], tokens])
    ).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy()
    current = encoded.indices.to_numpy()[2:]
    previous = np.roll(current, 1).astype(np.int64)
    previous[offsets[:-1][np.diff(offsets) > 0]] = 1
    pairs = np.concatenate([current, previous * len(vocabulary) + current])
    occurrences = np.sort(
        pairs * len(texts) + np.tile(offsets_to_row_indices(offsets), 2)
    )
    pairs, doc_indices = np.divmod(
        occurrences[find_run_starts(occurrences)], len(texts)
    )
    starts = find_run_starts(pairs)
    bounds = np.append(starts, len(pairs))
    toxic_counts = np.diff(lengths_to_offsets(labels.to_numpy()[doc_indices])[bounds])
    first, second = np.divmod(pairs[starts], len(vocabulary))
    return vocabulary[first], vocabulary[second], np.diff(bounds), toxic_counts


def _fit_class_models(counts: DataFrame, max_entries: int) -> ClassModels:
    bigrams = counts.filter(F.col("previous") != _ANY_TOKEN)
    stats = [
        counts.filter(F.col("previous") == _ANY_TOKEN).drop("previous"),
        bigrams.select("token", F.lit(1).alias("predecessors")),
        bigrams.select(
            F.col("previous").alias("token"), F.col("documents").alias("leads")
        ),
    ]
    stats = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), stats
    ).fillna(0)
    tokens = stats.groupBy("token").agg(
        *(F.sum(name).alias(name) for name in stats.columns[1:])
    )
    repeated = bigrams.filter(F.col("documents") > 1)
    return ClassModels.estimate(
        tokens.orderBy(F.desc("leads"), "token").limit(max_entries).toArrow(),
        repeated.orderBy(F.desc("documents"), "previous", "token")
        .limit(max_entries)
        .toArrow(),
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _fit_logistic(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression's slope and intercept by Newton's method with step halving.

    One non-toxic pseudo-example keeps the score below 0.5 when there is no training data, and a
    small L2 penalty keeps the weights finite when the classes are separable.
    """
    order = np.lexsort([labels, margins])
    margins, labels = np.append(margins[order], 0), np.append(labels[order], 0)
    scale = margins.std() or 1.0
    features = np.stack([margins / scale, np.ones(len(margins))], axis=1)
    penalty = 0.01

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + penalty * weights @ weights / 2

    weights = np.zeros(2)
    while True:
        scores = _sigmoid(features @ weights)
        hessian = features.T * (scores * (1 - scores)) @ features + penalty * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (labels - scores) - penalty * weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        if loss(weights) - loss(weights + step) < 1e-9:
            return float(weights[0] / scale), float(weights[1])
        weights += step
