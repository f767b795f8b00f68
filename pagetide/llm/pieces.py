"""Split texts into pieces that a byte-level BPE tokenizer encodes independently.

These tokenizers pre-tokenize with a fixed regex and never merge across its boundaries. Two kinds
of boundary can be detected from two bytes of context: whitespace after non-whitespace, and
punctuation after a letter or digit. Splitting there yields mostly single words, and each distinct
piece in a batch is encoded once. A missed boundary affects performance but not correctness.
"""

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from pagetide.llm.arrays import (
    build_binary_array,
    flatten_binary_array,
    flatten_list_array,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_SPACES, _PUNCTUATION = " \t\n\r", '.,;:!?)"'
# Characters with the Unicode White_Space property.
_WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _build_ending_mask(characters: str) -> np.ndarray:
    """Build a lookup table of the byte pairs in which any of the given characters can end."""
    mask = np.zeros((256, 256), bool)
    for *leading_bytes, last_byte in (character.encode() for character in characters):
        mask[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return mask


_BYTE_CLASSES = bytes(
    (chr(byte) in _SPACES) + 2 * (chr(byte) in _PUNCTUATION) for byte in range(256)
)
_LATIN = "".join(filter(str.isalnum, map(chr, range(0x180))))
_CAN_SPLIT_AFTER = np.stack(
    [
        _build_ending_mask(""),
        ~_build_ending_mask(_WHITE_SPACE),
        _build_ending_mask(_LATIN),
    ]
)


def read_tokenizer(path: str | None = None) -> str:
    """Read a byte-level BPE tokenizer's JSON definition, by default from `TOKENIZER_DIR`.

    Raises `ValueError` if the tokenizer would not encode pieces independently.
    """
    path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(config.get, ("normalizer", "truncation", "padding")))
        or any(map(model.get, unsupported_options))
        or any(map(_depends_on_context, config["added_tokens"]))
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return definition


def _depends_on_context(token: dict) -> bool:
    can_be_split = not set(token["content"]).isdisjoint(_SPACES + _PUNCTUATION)
    return can_be_split or token["lstrip"] or token["rstrip"] or token["single_word"]


def _split_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over byte offsets 0 to `len(data)` marking guaranteed pre-tokenizer splits."""
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    positions = np.flatnonzero(byte_classes != 0)
    preceding_bytes = (
        data.take(positions - distance, mode="clip") for distance in (2, 1)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = _CAN_SPLIT_AFTER[
        (byte_classes[positions], *preceding_bytes)
    ]
    return is_boundary


def split_into_pieces(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Return the pieces of all texts and the offset of each text's first piece."""
    data, offsets = flatten_binary_array(texts)
    is_boundary = _split_boundary_mask(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return build_binary_array(data, boundaries, pa.string()), np.searchsorted(
        boundaries, offsets
    )


def join_pieces(pieces: pa.StringArray, max_pieces: int) -> pa.StringArray:
    """Concatenate up to `max_pieces` pieces at a time without changing the token ID sequence."""
    data, offsets = flatten_binary_array(pieces)
    must_split = ~_split_boundary_mask(data)[offsets]
    must_split[::max_pieces] = must_split[-1] = True
    return build_binary_array(data, offsets[must_split], pa.string())


def encode_by_pieces(
    texts: pa.Array, encode_pieces: Callable[[pa.StringArray], pa.ListArray]
) -> pa.ListArray:
    """Encode each distinct piece once, then reassemble the token IDs for each text."""
    pieces, text_offsets = split_into_pieces(texts)
    dict_encoded = pieces.dictionary_encode()
    ids, offsets = flatten_list_array(encode_pieces(dict_encoded.dictionary))
    indices = dict_encoded.indices.to_numpy()
    lengths = np.diff(offsets).take(indices)
    ordered_ids = ids.take(concat_ranges(offsets.take(indices), lengths))
    return build_list_array(ordered_ids, lengths_to_offsets(lengths)[text_offsets])
