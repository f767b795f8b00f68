"""NumPy helpers for ragged arrays, stored as flat values and row offsets."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = np.cumsum(lengths)
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + length - 1`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_start)


def find(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or the array's length if absent."""
    indices = np.searchsorted(sorted_values, targets)
    if len(sorted_values):
        indices[sorted_values.take(indices, mode="clip") != targets] = len(
            sorted_values
        )
    return indices


def read_integers(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Read little-endian integers of up to eight bytes at arbitrary byte offsets in `data`."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    strided_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
    return strided_view[starts] & masks[sizes]


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType = pa.binary()
) -> pa.Array:
    """Build a binary or string array from bytes and offsets, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(dtype, len(offsets) - 1, buffers)


def flatten_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a list array, treating nulls as empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_rows(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Split `values` into one view per row."""
    bounds = offsets.tolist()
    return [values[start:stop] for start, stop in zip(bounds, bounds[1:])]


class ListBuilder:
    """Builder for an Arrow array of int32 lists that supports bulk appends."""

    def __init__(self, count: int):
        self._count = count
        self._rows = [np.empty(0, np.int64)]
        self._values = [np.empty(0, np.int32)]

    def extend(
        self, rows: np.ndarray, lengths: np.ndarray | int, values: np.ndarray
    ) -> None:
        """Append the flat `values` to `rows`, with `lengths` giving the number per row."""
        self._rows.append(np.repeat(rows, lengths))
        self._values.append(np.asarray(values, np.int32).ravel())

    def build(self) -> pa.ListArray:
        rows = np.concatenate(self._rows)
        values = np.concatenate(self._values)[np.argsort(rows, kind="stable")]
        return build_list_array(
            values, lengths_to_offsets(np.bincount(rows, minlength=self._count))
        )
