"""In-memory set similarity join using an R-tree of count vectors.

Tokens are hashed into buckets, and each set is represented by its vector of per-bucket counts. The
overlap of two sets is at most the sum of their element-wise minima, and the same sum over the upper
corners of two bounding boxes bounds every pair between them (Zhang et al., ICDE 2017).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, product

import numpy as np

from pagetide.llm.arrays import lengths_to_offsets, offsets_to_row_indices

_LEAF_POINTS = 32
# The bound only prunes dissimilar sets when each bucket has few tokens.
_TOKENS_PER_GROUP = 4
_GROUPS = range(16, 1025)


@dataclass(frozen=True)
class _Box:
    """An R-tree node: its `points`, their upper corner and their minimum and maximum set sizes."""

    points: np.ndarray
    corner: np.ndarray
    smallest: int
    largest: int
    children: tuple["_Box", ...]


def find_similar_pairs(
    sets: Sequence[np.ndarray], group_ids: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Find pairs of sets from different groups with Jaccard similarity of at least `threshold_pct`.

    Each set holds distinct random 64-bit tokens. Returns three rows: the indices of the first and
    second set of each pair, and the size of their intersection.
    """
    sizes = np.array([len(tokens) for tokens in sets])
    tokens = np.concatenate(sets).view(np.int64)
    set_indices = offsets_to_row_indices(lengths_to_offsets(sizes))
    num_buckets = min(max(sizes.max() // _TOKENS_PER_GROUP, _GROUPS[0]), _GROUPS[-1])
    vectors = np.bincount(
        set_indices * num_buckets + tokens % num_buckets,
        minlength=len(sets) * num_buckets,
    )
    vectors = vectors.reshape(-1, num_buckets).astype(np.int32)
    root = _build_tree(np.arange(len(sets)), vectors, sizes)
    bitsets = _build_shared_token_bitsets(tokens, set_indices, len(sets))

    matches = [np.empty((3, 0), np.int64)]
    for left_box, right_box in _candidate_leaf_pairs(root, root, threshold_pct):
        is_cross_group = group_ids[left_box.points, None] != group_ids[right_box.points]
        rows, columns = np.nonzero(
            np.triu(is_cross_group) if left_box is right_box else is_cross_group
        )
        left = left_box.points[rows]
        right = right_box.points[columns]
        upper_bounds = np.minimum(vectors[left], vectors[right]).sum(axis=1)
        is_candidate = _meets_threshold(
            upper_bounds, sizes[left] + sizes[right], threshold_pct
        )
        left = left[is_candidate]
        right = right[is_candidate]
        overlap = np.bitwise_count(bitsets[left] & bitsets[right]).sum(
            axis=1, dtype=np.int64
        )
        is_match = _meets_threshold(overlap, sizes[left] + sizes[right], threshold_pct)
        matches.append(np.stack([left, right, overlap])[:, is_match])
    return np.concatenate(matches, axis=1)


def _meets_threshold(
    overlap: np.ndarray | int, size_sum: np.ndarray | int, threshold_pct: int
):
    return 100 * overlap >= threshold_pct * (size_sum - overlap)


def _build_tree(points: np.ndarray, vectors: np.ndarray, sizes: np.ndarray) -> _Box:
    """Bulk-load the tree top-down, halving each box on its widest axis. Set size is also an axis."""
    coordinates = np.column_stack([vectors[points], sizes[points]])
    upper = coordinates.max(axis=0)
    lower = coordinates.min(axis=0)
    children = ()
    if len(points) > _LEAF_POINTS:
        sorted_points = points[
            np.argsort(coordinates[:, (upper - lower).argmax()], kind="stable")
        ]
        children = tuple(
            _build_tree(half, vectors, sizes)
            for half in np.array_split(sorted_points, 2)
        )
    return _Box(points, upper[:-1], lower[-1], upper[-1], children)


def _candidate_leaf_pairs(
    left: _Box, right: _Box, threshold_pct: int
) -> Iterator[tuple[_Box, _Box]]:
    """Yield the unique leaf pairs under two nodes that the overlap bound cannot prune."""
    upper_bound = min(
        np.minimum(left.corner, right.corner).sum(), left.largest, right.largest
    )
    if not _meets_threshold(upper_bound, left.smallest + right.smallest, threshold_pct):
        return
    if not left.children and not right.children:
        yield left, right
    elif left is right:
        for pair in combinations_with_replacement(left.children, 2):
            yield from _candidate_leaf_pairs(*pair, threshold_pct)
    else:
        for pair in product(left.children or [left], right.children or [right]):
            yield from _candidate_leaf_pairs(*pair, threshold_pct)


def _build_shared_token_bitsets(
    tokens: np.ndarray, set_indices: np.ndarray, num_sets: int
) -> np.ndarray:
    """Encode each set as a bitset, with one bit per token that appears in multiple sets."""
    _, token_indices, frequencies = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    is_shared = (frequencies > 1)[token_indices]
    bit_indices = np.cumsum(frequencies > 1)[token_indices[is_shared]].astype(np.uint64)
    bitsets = np.zeros((num_sets, int(bit_indices.max(initial=0)) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets,
        (set_indices[is_shared], bit_indices // 64),
        np.uint64(1) << bit_indices % 64,
    )
    return bitsets
