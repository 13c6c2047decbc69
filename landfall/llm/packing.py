"""Sequence packing using the minimum bin slack heuristic."""

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from landfall.llm.arrays import (
    to_binary_column,
    lengths_to_offsets,
    lengths_to_segment_ids,
)
from landfall.llm.runtime import Columns
from landfall.llm.tokens import Pool, Tokenization

_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_sequences(documents: DataFrame, tokenization: Tokenization) -> DataFrame:
    """Pack documents into training sequences and return one row per document chunk.

    ``start`` is the chunk's token offset in its document and ``doc_tokens`` is the document's token count.
    ``ids`` holds the chunk's ``length`` token ids as little-endian uint32. Chunks with the same ``sequence_id``
    are contiguous from ``offset`` 0; sequence ids are unique but not consecutive. Every input row is packed,
    including rows with a null or duplicate id. Empty input produces no rows.
    """
    return tokenization.map_pools(
        documents, partial(_place, tokenization.sequence_length), _SCHEMA
    )


def pack_minimum_slack(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack item indices into bins, each with the longest remaining item plus the subset that minimizes slack."""
    items_by_size = defaultdict(list)
    for item in reversed(range(len(lengths))):
        items_by_size[lengths[item]].append(item)
    sizes = sorted(items_by_size)

    def pop_item(size: int) -> int:
        if len(items_by_size[size]) == 1:
            del sizes[bisect_right(sizes, size) - 1]
        return items_by_size[size].pop()

    bins = []
    while sizes:
        free_space = capacity - sizes[-1]
        longest = pop_item(sizes[-1])
        size_counts = (
            (size, len(items_by_size[size]))
            for size in reversed(sizes[: bisect_right(sizes, free_space)])
        )
        bins.append(
            [
                longest,
                *map(
                    pop_item,
                    sorted(
                        solve_subset_sum(size_counts, free_space).elements(),
                        reverse=True,
                    ),
                ),
            ]
        )
    return bins


def solve_subset_sum(
    size_counts: Iterable[tuple[int, int]], target: int
) -> Counter[int]:
    """Return how many of each ``(size, count)`` to select to maximize the sum without exceeding ``target``.

    Uses a bitset in which bit ``s`` is set if the sizes seen so far can sum to ``s``, then backtracks through
    the intermediate bitsets to recover the counts. Sizes earlier in ``size_counts`` are preferred.
    """
    reachable = 1
    target_mask = (2 << target) - 1
    layers = []
    for size, count in size_counts:
        layers.append((size, reachable))
        for _ in range(min(count, target // size)):
            reachable |= (reachable << size) & target_mask
        if reachable >> target:
            break
    selected = Counter()
    remaining = reachable.bit_length() - 1
    for size, reachable_without in reversed(layers):
        while not reachable_without >> remaining & 1:
            selected[size] += 1
            remaining -= size
    return selected


def _place(capacity: int, pool: Pool) -> Columns:
    sequences = pack_minimum_slack(pool.lengths.tolist(), capacity)
    pool = pool.arranged(sequences)
    n_chunks = np.fromiter(map(len, sequences), np.int64)
    sequence_indices = lengths_to_segment_ids(n_chunks)
    return {
        **{
            name: pool.pieces[name]
            for name in ("doc_id", "start", "length", "doc_tokens")
        },
        "ids": to_binary_column(pool.ids.astype("<u4"), pool.offsets),
        "sequence_id": (pool.number << 32) + sequence_indices,
        "offset": pool.offsets[:-1]
        - pool.offsets[lengths_to_offsets(n_chunks)][sequence_indices],
    }
