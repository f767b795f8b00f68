"""Two interpolated Kneser-Ney bigram models, one per class, estimated from pooled counts.

Independently fitted models differ by chance on every rare n-gram, and over a long text that noise
outweighs the few informative words. Both models therefore start from counts pooled across the two
classes. A count is split by its observed class ratio only when that is statistically significant.
Otherwise the ratio backs off: a bigram uses that of its more discriminative token, and a token uses
the overall prior. Bigram probabilities are interpolated with per-class continuation counts, and
those with the pooled continuation counts, split in the same way.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pagetide.llm.arrays import find, offsets_to_row_indices

TEXT_START = 0
DISCOUNT = 0.75


@dataclass(frozen=True)
class ClassModels:
    """Model parameters as natural logs. Row 0 is the negative class and row 1 the positive class.

    A token's ID is its index in `tokens`. Out-of-vocabulary tokens get the ID `len(tokens)`.
    """

    tokens: np.ndarray
    log_unigram: np.ndarray
    log_backoff: np.ndarray
    bigrams: np.ndarray
    log_bigram: np.ndarray

    @classmethod
    def estimate(cls, tokens: pa.Table, bigrams: pa.Table) -> "ClassModels":
        """Estimate smoothed models from token and bigram document frequencies.

        Both tables hold total (`documents`) and positive-class (`marked`) counts. `tokens` also
        holds each `token`'s number of distinct `predecessors` and the total count of bigrams that
        start with it (`leads`). The bigram table (`previous`, `token`) may have been pruned.
        """
        token_stats = {name: np.asarray(tokens[name]) for name in tokens.column_names}
        order = np.argsort(token_stats["token"])
        vocab = token_stats["token"][order]
        token_stats = {
            name: np.append(counts[order], 0) for name, counts in token_stats.items()
        }
        previous_ids, current_ids = (
            find(vocab, np.asarray(bigrams[name])) for name in ("previous", "token")
        )
        bigram_keys = previous_ids * (len(vocab) + 1) + current_ids
        order = np.argsort(bigram_keys)
        order = order[np.maximum(previous_ids, current_ids)[order] < len(vocab)]
        previous_ids = previous_ids[order]
        current_ids = current_ids[order]
        n_docs, n_positive = (
            np.asarray(bigrams[name])[order] for name in ("documents", "marked")
        )

        prior_rate = (token_stats["marked"].sum() + 0.5) / (
            token_stats["documents"].sum() + 1
        )
        token_rates = _estimate_positive_rate(
            token_stats["marked"], token_stats["documents"], prior_rate
        )
        evidence = np.abs(_log_odds(token_rates) - _log_odds(prior_rate))
        discriminative_ids = np.where(
            evidence[previous_ids] < evidence[current_ids], current_ids, previous_ids
        )
        bigram_rates = _estimate_positive_rate(
            n_positive, n_docs, token_rates[discriminative_ids]
        )

        lifts = _compute_lifts(token_rates, prior_rate)
        pooled = _interpolate(token_stats["predecessors"], 1 / len(token_rates)) * lifts
        unigram_probs = _interpolate(
            token_stats["predecessors"] * lifts, pooled / pooled.sum(1, keepdims=True)
        )
        counts = n_docs * _compute_lifts(bigram_rates, token_rates[previous_ids])
        pruned_counts = token_stats["leads"] - np.bincount(
            previous_ids, n_docs, len(token_rates)
        )
        totals = (_sum_by(previous_ids, counts, len(token_rates)) + pruned_counts).clip(
            DISCOUNT
        )
        discounted_probs = (counts - DISCOUNT).clip(0) / totals[:, previous_ids]
        backoff = 1 - _sum_by(previous_ids, discounted_probs, len(token_rates))
        bigram_probs = (
            discounted_probs + backoff[:, previous_ids] * unigram_probs[:, current_ids]
        )
        return cls(
            vocab,
            np.log(unigram_probs),
            np.log(backoff),
            bigram_keys[order],
            np.log(bigram_probs),
        )

    def mean_log_likelihoods(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each text's mean per-token log-likelihood for both classes, or 0 if it is empty."""
        lengths = np.diff(offsets)
        current_ids = _find_repeated(self.tokens, tokens)
        previous_ids = np.roll(current_ids, 1)
        previous_ids[offsets[:-1][lengths > 0]] = find(
            self.tokens, np.array([TEXT_START])
        )
        log_probs = self.log_backoff.take(previous_ids, axis=1) + self.log_unigram.take(
            current_ids, axis=1
        )
        bigram_ids = _find_repeated(
            self.bigrams, previous_ids * (len(self.tokens) + 1) + current_ids
        )
        known_positions = np.flatnonzero(bigram_ids < len(self.bigrams))
        log_probs[:, known_positions] = self.log_bigram.take(
            bigram_ids[known_positions], axis=1
        )
        return _sum_by(
            offsets_to_row_indices(offsets), log_probs, len(lengths)
        ) / lengths.clip(1)


def _find_repeated(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    encoded = pa.array(queries).dictionary_encode()
    return find(sorted_values, encoded.dictionary.to_numpy()).take(
        encoded.indices.to_numpy()
    )


def _log_odds(rate: np.ndarray) -> np.ndarray:
    return np.log(rate / (1 - rate))


def _estimate_positive_rate(
    n_positive: np.ndarray, n_docs: np.ndarray, prior_rate: np.ndarray
) -> np.ndarray:
    """Return the observed positive rate where it is significant, and the prior rate otherwise.

    The likelihood-ratio threshold allows about one false positive among the n-grams that are
    frequent enough to reach it.
    """
    observed_rate = ((n_positive + prior_rate) / (n_docs + 1)).clip(1e-6, 1 - 1e-6)
    prior_rate = np.clip(prior_rate, 1e-6, 1 - 1e-6)
    log_ratio = (
        np.stack([n_docs - n_positive, n_positive])
        * np.log(_compute_lifts(observed_rate, prior_rate))
    ).sum(axis=0)
    threshold = max(np.count_nonzero(n_docs >= 4) / 5, 20)
    return np.where(log_ratio > np.log(threshold), observed_rate, prior_rate)


def _compute_lifts(rate: np.ndarray, prior_rate: np.ndarray) -> np.ndarray:
    """Return each n-gram's lift over the prior for the negative and positive classes."""
    return np.stack([(1 - rate) / (1 - prior_rate), rate / prior_rate])


def _interpolate(
    counts: np.ndarray, lower_order_probs: np.ndarray | float
) -> np.ndarray:
    """Apply absolute discounting and redistribute the freed mass by the lower-order distribution."""
    discounted_probs = (counts - DISCOUNT).clip(0) / counts.sum(
        axis=-1, keepdims=True
    ).clip(DISCOUNT)
    return (
        discounted_probs
        + (1 - discounted_probs.sum(axis=-1, keepdims=True)) * lower_order_probs
    )


def _sum_by(group_ids: np.ndarray, rows: np.ndarray, n_groups: int) -> np.ndarray:
    return np.stack([np.bincount(group_ids, row, n_groups) for row in rows])
