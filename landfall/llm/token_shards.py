"""Binary training shards: token id matrices packed with best-fit decreasing.

A shard consists of two NumPy files. ``NAME.npy`` is the token id matrix, with one padded sequence per row, and
can be memory-mapped. ``NAME.npz`` holds ``position_ids``, a matrix that resets to 0 at each segment, and
``cu_seqlens``, the cumulative segment lengths over the flattened matrix, as expected by attention kernels for
packed input. A row's padding counts as a separate segment, which starts at ``n_tokens``.
"""

import uuid
import zlib
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from landfall.llm.arrays import (
    distinct,
    to_list_column,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from landfall.llm.runtime import Columns
from landfall.llm.tokens import Pool, Tokenization
from landfall.sources.executors import resolve_filesystem
from landfall.sources.storage import Folder

INDEX_SCHEMA = """
    shard string, row_no int, n_tokens int, doc_ids array<long>, doc_starts array<long>, cu_seqlens array<int>,
    ids_crc32 long"""


def write_shards(
    documents: DataFrame, folder: Folder, tokenization: Tokenization, pad_id: int = 0
) -> DataFrame:
    """Write ``documents`` as shards to a new ``folder`` and return its index, with one row per sequence.

    The index is stored in ``folder/index`` and lists each row's segments: their document ids, their token
    offsets in those documents, and their cumulative lengths from 0. Concatenating a document's segments in
    ``doc_starts`` order reconstructs its token ids. ``ids_crc32`` is the checksum of the whole row.

    Every input row is written, including rows with a null or duplicate id; empty input produces an empty
    index. Each task writes its own shards, retries are idempotent, and the folder is published only when
    complete.
    """
    with folder.publishing() as staging:
        write_fn = partial(
            _write_shard, staging.create().path, tokenization.sequence_length, pad_id
        )
        tokenization.map_pools(documents, write_fn, INDEX_SCHEMA).write.parquet(
            (staging / "index").path
        )
    return (folder / "index").read_parquet(INDEX_SCHEMA)


def read_shard(folder: str, shard: str) -> dict[str, np.ndarray]:
    """Read a shard's ``input_ids``, ``position_ids``, ``cu_seqlens`` and ``n_tokens`` without a Spark session."""
    fs, path = resolve_filesystem(folder)
    with fs.open_input_file(f"{path}/{shard}.npy") as ids_file, fs.open_input_file(
        f"{path}/{shard}.npz"
    ) as metadata_file:
        return {"input_ids": np.load(ids_file), **np.load(metadata_file)}


class OpenBins:
    """Bins indexed by free space, with a max segment tree for best-fit lookups."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, bin_index: int, free_space: int) -> None:
        """Register bin ``bin_index`` as having ``free_space`` remaining."""
        self._bins[free_space].append(bin_index)
        self._set(free_space, free_space)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the fullest bin that fits ``size`` and return its index and free space, or None if none fits."""
        if self._greatest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < size)
        free_space = node - self._leaves
        if len(self._bins[free_space]) == 1:
            self._set(free_space, 0)
        return self._bins[free_space].pop(), free_space

    def _set(self, free_space: int, value: int) -> None:
        node = self._leaves + free_space
        while node and self._greatest[node] != value:
            self._greatest[node] = value
            value = max(value, self._greatest[node ^ 1])
            node = node // 2


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack item indices into bins, longest item first, placing each in the fullest bin that fits it."""
    bins, open_bins = [], OpenBins(capacity)
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        bin_index, free_space = open_bins.take_tightest(lengths[item]) or (
            len(bins),
            capacity,
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(item)
        open_bins.add(bin_index, free_space - lengths[item])
    return bins


def _write_shard(folder: str, capacity: int, pad_id: int, pool: Pool) -> Columns:
    sequences = best_fit_decreasing(pool.lengths.tolist(), capacity)
    pool = pool.arranged(sequences)
    n_rows = len(sequences)
    n_segments = np.fromiter(map(len, sequences), np.int64)
    first_segments = lengths_to_offsets(n_segments)
    row_offsets = pool.offsets[first_segments]
    n_tokens = np.diff(row_offsets)
    matrix = np.full((n_rows, capacity), pad_id, pool.ids.dtype)
    matrix[np.arange(capacity) < n_tokens[:, None]] = pool.ids

    row_indices = lengths_to_segment_ids(n_segments + 1)
    bounds_in_row = (
        pool.offsets[concat_ranges(first_segments[:-1], n_segments + 1)]
        - row_offsets[row_indices]
    )
    cu_seqlens = distinct(
        np.append(row_indices * capacity + bounds_in_row, matrix.size)
    )
    position_range = np.arange(capacity, dtype=np.min_scalar_type(capacity))
    position_ids = np.concatenate(
        [position_range[:length] for length in np.diff(cu_seqlens)]
    ).reshape(matrix.shape)

    shard = f"shard-{pool.number:06d}"
    metadata = {
        "position_ids": position_ids,
        "cu_seqlens": cu_seqlens,
        "n_tokens": n_tokens,
    }
    _write_file_atomically(
        folder, f"{shard}.npy", lambda stream: np.save(stream, matrix)
    )
    _write_file_atomically(
        folder, f"{shard}.npz", lambda stream: np.savez_compressed(stream, **metadata)
    )
    return {
        "shard": pa.repeat(shard, n_rows),
        "row_no": np.arange(n_rows),
        "n_tokens": n_tokens,
        "doc_ids": to_list_column(pool.pieces["doc_id"].combine_chunks(), n_segments),
        "doc_starts": to_list_column(pool.pieces["start"].combine_chunks(), n_segments),
        "cu_seqlens": to_list_column(bounds_in_row.astype(np.int32), n_segments + 1),
        "ids_crc32": [zlib.crc32(row) for row in matrix],
    }


def _write_file_atomically(
    folder: str, name: str, write_fn: Callable[[pa.NativeFile], None]
) -> None:
    """Write to a hidden temporary file and rename it, so two attempts of a task never write to the same file."""
    fs, path = resolve_filesystem(folder)
    temp_path = f"{path}/_{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        write_fn(stream)
    fs.move(temp_path, f"{path}/{name}")
