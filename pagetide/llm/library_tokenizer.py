"""Tokenization with the `tokenizers` library, backed by a per-worker cache of encoded pieces."""

from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from pagetide.llm.arrays import (
    build_binary_array,
    flatten_binary_array,
    build_list_array,
    lengths_to_offsets,
)
from pagetide.llm.pieces import encode_by_pieces, join_pieces, read_tokenizer
from pagetide.llm.token_files import Tokenize

_MAX_CACHED_PIECES = 300_000
_MAX_CACHED_PIECE_LENGTH = 32
_PIECES_PER_CALL = 64


def load_library_tokenizer(spark: SparkSession, path: str | None = None) -> Tokenize:
    """Return an executor-side function that encodes texts without adding special tokens."""
    broadcast_tokenizer = spark.sparkContext.broadcast(
        _CachingTokenizer(read_tokenizer(path))
    )
    return lambda texts: encode_by_pieces(
        texts, broadcast_tokenizer.value.encode_pieces
    )


class _CachingTokenizer:
    """Tokenizer that caches the first pieces a worker sees, which include the frequent ones."""

    def __init__(self, definition: str):
        self._definition = definition
        self._known: dict[str, bytes] = {}

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The decoded byte length of each token ID. Regular tokens use one character per byte."""
        sizes = {
            token_id: len(token)
            for token, token_id in self._library.get_vocab().items()
        }
        for token_id, added_token in self._library.get_added_tokens_decoder().items():
            sizes[token_id] = len(added_token.content.encode())
        return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])

    def encode_pieces(self, pieces: pa.StringArray) -> pa.ListArray:
        cache_keys = pieces.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        packed_ids = list(map(self._known.get, cache_keys))
        miss_indices = [index for index, ids in enumerate(packed_ids) if ids is None]
        uncached_pieces = pieces.take(np.array(miss_indices, np.int64))
        for index, ids in zip(miss_indices, self._ask_library(uncached_pieces)):
            packed_ids[index] = ids
        for index in miss_indices[: _MAX_CACHED_PIECES - len(self._known)]:
            if len(cache_keys[index]) <= _MAX_CACHED_PIECE_LENGTH:
                self._known[cache_keys[index]] = packed_ids[index]
        ids, offsets = flatten_binary_array(pa.array(packed_ids, pa.binary()))
        return build_list_array(ids.view(np.int32), offsets // 4)

    def _ask_library(self, pieces: pa.StringArray) -> list[bytes]:
        """Encode pieces in batches, then split the token IDs back into pieces by byte offset."""
        encodings = (
            self._library.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in join_pieces(pieces, _PIECES_PER_CALL).to_pylist()
        )
        ids = np.fromiter(chain.from_iterable(encodings), np.int32)
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), flatten_binary_array(pieces)[1]
        )
        return (
            build_binary_array(ids.view(np.uint8), 4 * id_offsets)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
