"""Byte-level BPE vocabulary and an exact implementation of its merge rules.

Each word starts as one token per byte. The lowest-ranked adjacent pair is merged repeatedly,
leftmost first on ties, until no mergeable pair remains.
"""

import heapq
import json
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from pagetide.llm.arrays import (
    ListBuilder,
    find,
    flatten_binary_array,
    flatten_list_array,
    build_list_array,
    split_rows,
)

# Longer words are merged individually with a heap, because the vectorized merge is quadratic.
_MAX_VECTORIZED_LENGTH = 48
# The pre-tokenizer treats a piece matching this pattern as a single word.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ſ]+$"


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, else the next code point from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0x100)} - {0xAD}
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in visible else next(fallback_code_points))
        for byte in range(256)
    ]


class Vocabulary:
    """Tokens, merge rules and special tokens parsed from a tokenizer's JSON definition."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        vocab = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._byte_ids = np.array(
            [vocab[character] for character in alphabet], np.int64
        )

        raw_merges = config["model"]["merges"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in raw_merges
        ]
        pairs = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )
        self._pairs = np.sort(pairs)
        self._ranks = np.append(np.argsort(pairs), len(pairs))

        char_to_byte = {character: byte for byte, character in enumerate(alphabet)}
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)]
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token IDs to text, replacing invalid UTF-8 with U+FFFD."""
        values, offsets = flatten_list_array(ids)
        data, token_offsets = flatten_binary_array(self._spellings.take(values))
        texts = split_rows(data, token_offsets[offsets])
        return pa.array(
            [text.tobytes().decode(errors="replace") for text in texts], pa.string()
        )

    def encode_pieces(self, pieces: pa.StringArray) -> pa.ListArray:
        """Encode each piece to token IDs. Text matching a special token encodes as that token."""
        is_plain = pc.match_substring_regex(pieces, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain_indices = np.flatnonzero(is_plain)
        mixed_indices = np.flatnonzero(~is_plain)
        split_words = pa.array(
            map(self._words, pieces.take(mixed_indices).to_pylist()),
            pa.list_(pa.string()),
        )
        words = pa.concat_arrays([pieces.take(plain_indices), split_words.flatten()])
        piece_indices = np.concatenate(
            [
                plain_indices,
                mixed_indices[split_words.value_parent_indices().to_numpy()],
            ]
        )
        ids, offsets = flatten_list_array(self._encode_words(words))
        builder = ListBuilder(len(pieces))
        builder.extend(piece_indices, np.diff(offsets), ids)
        return builder.build()

    @cached_property
    def _splitters(self) -> tuple[re.Pattern, ByteLevel]:
        """The special-token regex and the library's pre-tokenizer, used so Unicode tables match."""
        longest_first = sorted(self._special, key=len, reverse=True)
        special_pattern = "|".join(map(re.escape, longest_first)) or "(?!)"
        return re.compile(f"({special_pattern})"), ByteLevel(add_prefix_space=False)

    def _words(self, piece: str) -> list[str]:
        special_pattern, pre_tokenizer = self._splitters
        words = []
        for part in special_pattern.split(piece):
            if part in self._special:
                words.append(part)
            else:
                words += (
                    part[start:stop]
                    for _, (start, stop) in pre_tokenizer.pre_tokenize_str(part)
                )
        return words

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        data, offsets = flatten_binary_array(words)
        tokens = self._byte_ids[data]
        lengths = np.diff(offsets)
        builder = ListBuilder(len(words))
        for special_token, token_id in self._special.items():
            special_indices = np.flatnonzero(
                pc.equal(words, special_token).to_numpy(zero_copy_only=False)
            )
            builder.extend(special_indices, 1, np.full(len(special_indices), token_id))
            lengths[special_indices] = 0
        long_indices = np.flatnonzero(lengths > _MAX_VECTORIZED_LENGTH)
        for word_index, unmerged in zip(
            long_indices,
            build_list_array(tokens, offsets).take(long_indices).to_pylist(),
        ):
            merged = self._merge_with_heap(unmerged)
            builder.extend(word_index, len(merged), merged)

        # Each merge shortens a word by one token, moving it into the batch for the next length.
        active_indices = np.empty(0, np.int64)
        batch = np.empty((0, _MAX_VECTORIZED_LENGTH), np.int64)
        for length in range(_MAX_VECTORIZED_LENGTH, 0, -1):
            new_indices = np.flatnonzero(lengths == length)
            active_indices = np.concatenate([active_indices, new_indices])
            batch = np.concatenate(
                [batch, tokens[offsets[new_indices, None] + np.arange(length)]]
            )
            can_merge, merged_batch = self._merge_once(batch)
            builder.extend(active_indices[~can_merge], length, batch[~can_merge])
            active_indices = active_indices[can_merge]
            batch = merged_batch
        return builder.build()

    def _merge_once(self, batch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the mergeable rows, and those rows after their lowest-ranked merge."""
        no_rank = len(self._merged)
        ranks = np.full(batch.shape, no_rank)
        ranks[:, :-1] = self._ranks[
            find(self._pairs, batch[:, :-1] << 32 | batch[:, 1:])
        ]
        min_ranks = ranks.min(axis=1)
        can_merge = min_ranks < no_rank
        batch = batch[can_merge]
        merge_positions = ranks[can_merge].argmin(axis=1)
        is_before_merge = np.arange(batch.shape[1] - 1) < merge_positions[:, None]
        merged_batch = np.where(is_before_merge, batch[:, :-1], batch[:, 1:])
        merged_batch[np.arange(len(batch)), merge_positions] = self._merged[
            min_ranks[can_merge]
        ]
        return can_merge, merged_batch

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._ranks.tolist()))

    def _merge_with_heap(self, tokens: list[int]) -> list[int]:
        sentinel = -1
        tokens = [sentinel, *tokens, sentinel]
        prev_index = list(range(-1, len(tokens)))
        next_index = list(range(1, len(tokens) + 1))

        def get_rank(left: int) -> int | None:
            return self._rank_of_pair.get(tokens[left] << 32 | tokens[next_index[left]])

        def find_candidates(*positions: int) -> list[tuple[int, int]]:
            return [
                (rank, left)
                for left in positions
                if (rank := get_rank(left)) is not None
            ]

        heap = sorted(find_candidates(*range(len(tokens) - 1)))
        while heap:
            rank, left = heapq.heappop(heap)
            if rank == get_rank(left):
                right = next_index[left]
                tokens[left], tokens[right] = int(self._merged[rank]), sentinel
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                for candidate in find_candidates(prev_index[left], left):
                    heapq.heappush(heap, candidate)
        return [token for token in tokens if token != sentinel]
