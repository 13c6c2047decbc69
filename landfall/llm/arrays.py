"""Vectorised helpers for the work inside a task: ragged arrays, hashing and grouping."""

import numpy as np
import pyarrow as pa

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs begins, followed by the end of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``range(start, start + length)`` over all pairs."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return values


def window_coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a window of ``width`` that begins at one of the distinct ``starts``."""
    steps = np.zeros(size + 1, np.int32)
    steps[starts] = 1
    steps[starts + width] -= 1
    return np.cumsum(steps[:-1], dtype=np.int32) > 0


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Which elements differ from the one before them; the first does."""
    first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return first


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    ordered = np.sort(values)
    return ordered[run_start_mask(ordered)]


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of each ordered pair of hashes."""
    return mix64(left * GOLDEN_GAMMA + right)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every byte of each span of ``data``, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight_at = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(eight_at[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    longer = np.flatnonzero(lengths > 8)
    n_further = (lengths[longer] - 1) // 8
    span = np.repeat(longer, n_further)
    skipped = 8 * concat_ranges(1, n_further)
    further = (
        eight_at[starts[span] + skipped]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span] - skipped, 8)]
    )
    hashes[longer] += np.add.reduceat(
        combine(skipped.view(np.uint64), mix64(further)),
        lengths_to_offsets(n_further)[:-1],
    )
    return combine(lengths.view(np.uint64), hashes)


class Groups:
    """The elements of an array grouped by value: the ascending distinct ``keys`` and each element's ``index``."""

    def __init__(self, values: np.ndarray):
        self._order = np.argsort(values)
        ordered = values[self._order]
        first = run_start_mask(ordered)
        self._starts = np.flatnonzero(first)
        self.keys = ordered[self._starts]
        self.index = np.empty(len(values), np.int32)
        self.index[self._order] = np.cumsum(first, dtype=np.int32) - 1

    def sizes(self) -> np.ndarray:
        """The number of elements of each group."""
        return np.diff(self._starts, append=len(self._order))

    def reduce(self, function: np.ufunc, values: np.ndarray) -> np.ndarray:
        """One value per group from one value per element."""
        return function.reduceat(values[self._order], self._starts)

    def varies(self, values: np.ndarray) -> np.ndarray:
        """For each group, whether its elements have more than one of ``values``."""
        return self.reduce(np.minimum, values) != self.reduce(np.maximum, values)


def flatten_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """A binary column without nulls as one array of ``dtype`` and the offsets of its rows in it."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return data, (offsets - offsets[0]) // data.itemsize


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of ``values`` cut into rows at ``offsets``; the inverse of :func:`flatten_binary`."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_column(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """``values`` cut into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
