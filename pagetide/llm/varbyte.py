"""Stream VByte encoding of 32-bit integers, with separate control and data streams.

A value takes one to four data bytes, and one control byte holds the sizes of four values (Lemire,
Kurz and Rupp, 2018). Decoding is branchless: a lookup table gives the sizes for each control byte.
"""

import numpy as np

from pagetide.llm.arrays import lengths_to_offsets

GROUP_SIZE = 4
_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
# For each control byte: the sizes of its four values, and which of their 16 bytes are stored.
_SIZES = (np.arange(256, dtype=np.uint8)[:, None] >> _SHIFTS & 3) + 1
_STORED_BYTE_MASKS = (np.arange(4) < _SIZES[:, :, None]).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode `values` as control bytes and data bytes. The length must be a multiple of four."""
    groups = values.astype("<u4").reshape(-1, GROUP_SIZE)
    extra_bytes = sum((groups >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    controls = sum(extra_bytes[:, i] << shift for i, shift in enumerate(_SHIFTS))
    return controls, groups.view(np.uint8).ravel().take(_stored_byte_indices(controls))


def decode(controls: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode `data` into four values per control byte."""
    values = np.zeros(GROUP_SIZE * len(controls), "<u4")
    values.view(np.uint8)[_stored_byte_indices(controls)] = data
    return values


def data_offsets(controls: np.ndarray) -> np.ndarray:
    """Return the offset into the data stream for each control byte."""
    return lengths_to_offsets(_SIZES.sum(axis=1).take(controls))


def _stored_byte_indices(controls: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_STORED_BYTE_MASKS.take(controls, axis=0))
