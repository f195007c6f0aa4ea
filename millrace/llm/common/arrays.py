"""Conversions between Arrow arrays and flat NumPy arrays that avoid creating a Python object per value."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The shifts and multipliers of the SplitMix64 finaliser.
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_MIX_LAST_SHIFT = 31


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary())
    texts = texts.fill_null(b"") if texts.null_count else texts
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def list_view(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of all lists and their offsets. Nulls are treated as empty lists."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets. This is the inverse of `list_view`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_rows(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def padded_matrix(lists: pa.ListArray, dtype: type) -> np.ndarray:
    """Convert a list array to a matrix with one row per list, right-padding shorter lists with zeros."""
    values, offsets = list_view(lists)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lists), lengths.max(initial=0)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by their total length."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def ragged_range(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[starts[i], starts[i] + lengths[i])``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows of each segment. Empty segments sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def text_slices(
    texts: pa.Array, max_bytes: int, max_rows: int = 2048
) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts within both limits. A text over ``max_bytes`` gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        rows_within_budget = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right"))
            - 1
            - start
        )
        num_rows = max(1, min(rows_within_budget, max_rows))
        yield texts.slice(start, num_rows)
        start += num_rows


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    for shift, multiplier in _MIX_STEPS:
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(multiplier)
    return values ^ (values >> np.uint64(_MIX_LAST_SHIFT))
