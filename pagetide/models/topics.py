"""Topic modelling on title tokens, and daily page views per topic.

Titles are short and cover one subject, so the model is a mixture of unigrams: each hourly row has
one topic that generates all its tokens (Nigam et al., 2000). It is fitted by expectation
maximisation over all titles, weighted by their hourly row counts. The model is stored in a table
keyed by term, so the vocabulary size is unbounded. Sums use fixed-point arithmetic, so they do not
depend on task order. Titles stay in their `blocks` throughout the fit.
"""

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.numbers import SCORE_DECIMALS
from pagetide.models.blocks import Block, TitleBlocks, staged_blocks
from pagetide.operators.ranking import collect_top_n
from pagetide.operators.sharing import join_lookup
from pagetide.operators.terms import term_counts
from pagetide.runtime import Save, materialize, staging_area
from pagetide.sources.store import Table, TableStore

# Each term's log-probability per topic. The row with an empty term holds the topic log-priors.
TOPIC_TERMS = Table("topic_terms", "term string, log_chances array<double>")

_NUM_TOP_TERMS = 8
_FIXED_POINT_SCALE = 1 << 16
_SMOOTHING = 0.1 * _FIXED_POINT_SCALE
# EM has converged when the per-row log-likelihood gain exceeds neither this nor the previous gain.
_TOLERANCE = 0.01


def fit_topics(corpus: DataFrame, store: TableStore, topics: int = 10) -> DataFrame:
    """Fit and store the model, and return each title's `topic_id` and that topic's `top_terms`.

    Terms are ranked by the number of the topic's hourly rows that contain them. Titles without
    tokens are dropped.
    """
    titles = corpus.filter(F.size("tokens") > 0).select(
        "pagename", "documents", "tokens"
    )
    with staging_area(store.spark) as save, store.transaction() as transaction:
        model = (
            store.read(TOPIC_TERMS, [])
            if titles.isEmpty()
            else _fit(titles, topics, save)
        )
        transaction.replace(TOPIC_TERMS, model)
    assigned = materialize(assign_topics(titles, store))

    doc_frequencies = (
        term_counts(assigned)
        .groupBy("topic_id", "term")
        .agg(F.sum("documents").alias("uses"))
    )
    order = [F.desc("uses"), "term"]
    top_terms = collect_top_n(
        doc_frequencies, ["topic_id"], order, "term", "top_terms", _NUM_TOP_TERMS
    )
    # Safe to broadcast: one row per topic.
    return assigned.select("pagename", "topic_id").join(
        F.broadcast(top_terms), "topic_id"
    )


def assign_topics(titles: DataFrame, store: TableStore) -> DataFrame:
    """Add the most likely `topic_id` under the stored model. Expects distinct rows with `tokens`."""
    model = store.read(TOPIC_TERMS)
    prior_row = model.filter(F.col("term") == "").first()
    if prior_row is None:
        return titles.withColumn("topic_id", F.lit(0)).limit(0)
    log_priors = np.array(prior_row.log_chances)

    def predict_topics(block: Block, term_log_probs: np.ndarray) -> np.ndarray:
        return _joint_log_probs(block, term_log_probs, log_priors).argmax(axis=0)

    blocks = TitleBlocks(titles.filter(F.isnotnull("tokens")))
    return blocks.labelled(model, len(log_priors), predict_topics, "topic_id")


def _fit(titles: DataFrame, topics: int, save: Save) -> DataFrame:
    initial_topic = F.pmod(F.xxhash64("pagename"), F.lit(topics))
    with staged_blocks(titles.withColumn("dealt", initial_topic)) as blocks:
        counts = blocks.add_up(
            lambda block, _: _init_topic_counts(block, topics),
            _summarise_counts,
            topics,
            save,
        )
        log_likelihood, gain = -math.inf, math.inf
        while True:
            e_step = partial(
                _expectation_step,
                rows=counts.totals[:topics],
                words=_smoothed_totals(counts.summary),
            )
            counts = blocks.add_up(e_step, _summarise_counts, topics, save, counts)
            new_log_likelihood = float(counts.totals[-2] / counts.totals[-1])
            previous_gain, gain, log_likelihood = (
                gain,
                new_log_likelihood - log_likelihood,
                new_log_likelihood,
            )
            if math.isfinite(previous_gain) and gain <= min(previous_gain, _TOLERANCE):
                return save(
                    _build_model(
                        blocks.by_term(counts), counts.totals[:topics], counts.summary
                    )
                )


def _init_topic_counts(block: Block, topics: int) -> tuple[np.ndarray, np.ndarray]:
    """Initialise counts from soft assignments biased towards each title's hash-assigned topic."""
    is_initial_topic = block.titles["dealt"].to_numpy() == np.arange(topics)[:, None]
    return _expected_counts(block, (1 + is_initial_topic) / (topics + 1))


def _joint_log_probs(
    block: Block, term_log_probs: np.ndarray, log_priors: np.ndarray
) -> np.ndarray:
    """Return the joint log-probability of each topic and each title's in-vocabulary terms."""
    log_likelihoods = np.array(
        [block.by_title(log_probs[block.places]) for log_probs in term_log_probs]
    )
    return np.round(log_likelihoods + log_priors[:, None], SCORE_DECIMALS)


def _expectation_step(
    block: Block, uses: np.ndarray, rows: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute `_expected_counts` under the previous iteration's model.

    The log-likelihood and the total hourly row count are appended to the per-topic row counts.
    """
    log_joint = _joint_log_probs(
        block, np.log((uses + _SMOOTHING) / words[:, None]), _log_priors(rows)
    )
    max_log_joint = log_joint.max(axis=0)
    scaled_probs = np.exp(log_joint - max_log_joint)
    normaliser = scaled_probs.sum(axis=0)
    documents = block.titles["documents"].to_numpy()
    uses, rows = _expected_counts(block, scaled_probs / normaliser)
    return uses, np.append(
        rows,
        [((max_log_joint + np.log(normaliser)) * documents).sum(), documents.sum()],
    )


def _expected_counts(
    block: Block, responsibilities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each topic's expected term counts and hourly row count, given `responsibilities`."""
    weights = block.titles["documents"].to_numpy().astype(np.int64) * _FIXED_POINT_SCALE
    row_counts = np.rint(responsibilities * weights).astype(np.int64)
    return np.array(
        [block.by_term(counts[block.owners]) for counts in row_counts]
    ), row_counts.sum(axis=1)


def _summarise_counts(uses: np.ndarray, _: np.ndarray) -> np.ndarray:
    """Return each topic's total term count, followed by the number of distinct terms."""
    return np.append(uses.sum(axis=1), uses.shape[1])


def _smoothed_totals(summary: np.ndarray) -> np.ndarray:
    return summary[:-1] + summary[-1] * _SMOOTHING


def _log_priors(rows: np.ndarray) -> np.ndarray:
    return np.log((rows + _SMOOTHING) / (rows + _SMOOTHING).sum())


def _build_model(
    counts_by_term: DataFrame, rows: np.ndarray, summary: np.ndarray
) -> DataFrame:
    """Build the table of smoothed term log-probabilities and log-priors from expected counts."""
    topic_totals = F.lit(_smoothed_totals(summary).tolist())
    term_log_probs = F.zip_with(
        "sums", topic_totals, lambda count, total: F.ln((count + _SMOOTHING) / total)
    )
    log_priors = counts_by_term.sparkSession.range(0, 1, 1, 1).select(
        F.lit(""), F.lit(_log_priors(rows).tolist())
    )
    return counts_by_term.select("term", term_log_probs.alias("log_chances")).union(
        log_priors
    )


def daily_topic_views(daily: DataFrame, topics: DataFrame) -> DataFrame:
    """Return daily `titles`, `pageviews` and `share` by topic. Unmatched titles get a null topic."""
    daily_title_views = daily.groupBy("view_date", "pagename").agg(
        F.sum("pageviews").alias("pageviews")
    )
    daily_total = F.sum("pageviews").over(Window.partitionBy("view_date"))
    return (
        join_lookup(daily_title_views, topics, ["pagename"], "left")
        .groupBy("view_date", "topic_id", "top_terms")
        .agg(F.count("*").alias("titles"), F.sum("pageviews").alias("pageviews"))
        .withColumn("share", F.try_divide("pageviews", daily_total))
    )
