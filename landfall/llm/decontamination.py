"""Detect benchmark passages in documents using approximate string matching.

By the q-gram lemma, a text within ``k`` edits of a passage of ``m`` characters shares at least
``m + 1 - q * (k + 1)`` of its q-grams, all within a band of ``k + 1`` adjacent diagonals of the alignment matrix.
Each item's q-grams are indexed once, by position. A passage-length window slides along every such band and is
aligned wherever it meets that threshold, so no match is missed, regardless of its start offset in the item.

The benchmark is broadcast in blocks of bounded size; documents are scanned without a shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from landfall.llm.arrays import (
    Groups,
    distinct,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from landfall.llm.runtime import (
    Columns,
    filter_texts,
    join_results,
    map_texts,
    count_rows_and_bytes,
    row_key,
    stored,
    select_texts,
)

_GRAM_MULTIPLIER = np.uint32(0x9E3779B1)
_LOW_HALF = 0xFFFFFFFF
_MAX_HITS = 1 << 21
_MAX_ALIGNMENTS = 1 << 12
# Adjacent bands that meet the q-gram threshold are aligned together, this many diagonals at a time.
_DIAGONAL_STEP = 16
# Maximum number of benchmark block indexes a task holds in memory at once.
_BLOCKS_IN_MEMORY = 4
_LEAK_SCHEMA = "doc_id long, row_key long, item_id long, item long, n_passages long, edit_rate double"


@dataclass(frozen=True)
class _BlockIndex:
    """One benchmark block: an index per q-gram size, plus each item's id, start offset and passage length."""

    indexes: list["PassageIndex"]
    item_ids: pa.ChunkedArray
    starts: np.ndarray
    passage_chars: np.ndarray

    def search(self, texts: pa.Array) -> np.ndarray:
        """Search a binary column and return a matrix with one (text, passage, edit distance) column per match."""
        normalized = normalize(texts)
        matches = [
            result for index in self.indexes for result in index.search(*normalized)
        ]
        return np.concatenate([np.zeros((3, 0), np.int64), *matches], axis=1)


@dataclass(frozen=True)
class Decontamination:
    """Finds documents that contain a passage of a benchmark item with at most ``edit_percent`` percent edits.

    Texts are lowercased and each run of non-alphanumeric characters is collapsed to one space before comparison.
    An item of at most ``passage_chars`` characters is a single passage; in a longer item, every substring of that
    length is a passage, so partial quotes also match. Items shorter than ``min_chars``, including null and blank
    ones, are not evidence of contamination and never match. ``benchmark`` has ``item_id`` and ``text`` columns;
    the documents are scanned once per ``block_bytes`` of benchmark data.
    """

    edit_percent: int = 10
    passage_chars: int = 120
    min_chars: int = 20
    gram_chars: int = 8
    block_bytes: int = 1 << 20

    def __post_init__(self):
        if not (
            0 <= self.edit_percent < 50
            and 1 <= self.min_chars <= self.passage_chars
            and self.gram_chars >= 1
        ):
            raise ValueError(
                "Edits must stay under 50 percent, and lengths be positive and in order"
            )

    def leaks(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return one row per matching document and item, with ``n_passages`` matched and the minimum ``edit_rate``.

        Null ids are passed through. Rows with the same id and text are reported once.
        """
        return self._leaks(documents, self._blocks(benchmark)).drop("row_key")

    def flag(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``contaminated``, sorted ``item_ids`` and minimum ``edit_rate`` (or null)."""
        matches = self._leaks(documents, self._blocks(benchmark)).groupBy("row_key")
        matches = matches.agg(
            sort_array(collect_set("item_id")).alias("items"),
            F.min("edit_rate").alias("edit_rate"),
        )
        return (
            documents.select("doc_id", row_key())
            .join(matches, "row_key", "left")
            .select(
                "doc_id",
                col("edit_rate").isNotNull().alias("contaminated"),
                coalesce("items", array()).alias("item_ids"),
                "edit_rate",
            )
        )

    def filter(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop contaminated rows from ``documents``. Null and empty texts are kept.

        A benchmark of only a few blocks is applied in one pass without a shuffle. For a larger one, matches are
        computed block by block and removed with an anti join.
        """
        blocks = self._blocks(benchmark)
        if len(blocks) > _BLOCKS_IN_MEMORY:
            return join_results(
                documents, self._leaks(documents, blocks), "left_anti"
            ).select("row.*")
        for items in blocks:
            documents = filter_texts(
                documents, partial(_uncontaminated_mask, self._shared_index(items))
            )
        return documents

    def _blocks(self, benchmark: DataFrame) -> list[DataFrame]:
        items = select_texts(
            benchmark.select(col("item_id").alias("doc_id"), "text")
        ).distinct()
        n_blocks = max(1, math.ceil(count_rows_and_bytes(items)[1] / self.block_bytes))
        block_id = pmod(xxhash64("doc_id", "text"), lit(n_blocks))
        return [items.filter(block_id == i) for i in range(n_blocks)]

    def _leaks(self, documents: DataFrame, blocks: list[DataFrame]) -> DataFrame:
        texts = select_texts(documents, row_key())
        matches = reduce(
            DataFrame.union, (self._scan(texts, items) for items in blocks)
        )
        return matches.groupBy("doc_id", "row_key", "item_id").agg(
            F.sum("n_passages").alias("n_passages"),
            F.min("edit_rate").alias("edit_rate"),
        )

    def _scan(self, texts: DataFrame, items: DataFrame) -> DataFrame:
        """Match ``texts`` against one block of ``items``, deduplicating rows with the same id and text."""
        broadcast_index = self._shared_index(items)
        matches = stored(
            map_texts(
                texts, partial(_find_contamination, broadcast_index), _LEAK_SCHEMA
            )
        )
        broadcast_index.unpersist()
        return matches.distinct()

    def _shared_index(self, items: DataFrame) -> Broadcast[_BlockIndex]:
        block = items.toArrow()
        codes, offsets = normalize(block["text"])
        starts = offsets[:-1]
        sizes = np.maximum(np.diff(offsets) - 1, 0)
        lengths = np.minimum(sizes, self.passage_chars)
        max_edits = lengths * self.edit_percent // 100
        item_indices = np.flatnonzero(sizes >= self.min_chars)
        # Short passages need shorter q-grams to guarantee that at least one is unaffected by the edits.
        gram_sizes = np.minimum(self.gram_chars, lengths // (max_edits + 1))[
            item_indices
        ]
        indexes = [
            PassageIndex(
                codes,
                item_indices[gram_sizes == q],
                starts,
                sizes,
                max_edits,
                int(q),
                self.passage_chars,
            )
            for q in distinct(gram_sizes)
        ]
        return items.sparkSession.sparkContext.broadcast(
            _BlockIndex(indexes, block["doc_id"], starts, lengths)
        )


def _find_contamination(
    shared: Broadcast[_BlockIndex], batch: pa.RecordBatch
) -> Columns:
    """Return one row per matching text and item. ``item`` distinguishes items in a block that share an id."""
    index = shared.value
    rows, passages, edits = index.search(batch["text"])
    groups = Groups(
        (rows << 32) + np.searchsorted(index.starts, passages, side="right") - 1
    )
    rows = groups.keys >> 32
    items = groups.keys & _LOW_HALF
    return {
        "doc_id": batch["doc_id"].take(rows),
        "row_key": batch["row_key"].take(rows),
        "item_id": index.item_ids.take(items).combine_chunks(),
        "item": items,
        "n_passages": np.bincount(
            distinct((groups.index.astype(np.int64) << 32) + passages) >> 32
        ),
        "edit_rate": groups.reduce(np.minimum, edits) / index.passage_chars[items],
    }


def _uncontaminated_mask(shared: Broadcast[_BlockIndex], texts: pa.Array) -> np.ndarray:
    rows, _, _ = shared.value.search(texts)
    return np.bincount(rows, minlength=len(texts)) == 0


@cache
def _build_normalization_table() -> np.ndarray:
    """Build a lookup table that maps alphanumeric code points to lowercase and all others to a space."""
    codes = np.arange(0x110000, dtype=np.uint32)
    characters = codes.view("U1")
    table = np.where(np.strings.isalnum(characters), codes, np.uint32(ord(" ")))
    for code in np.flatnonzero(
        np.strings.istitle(characters) & np.strings.isalnum(characters)
    ):
        table[code] = ord(chr(code).lower()[0])
    return table


def normalize(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary column's case-folded code points, with one space after each word, and each text's offset."""
    # The German sharp s uppercases to "SS", which a per-character lookup table cannot reverse.
    decoded = [
        text.decode(errors="replace").replace("ß", "ss") + " "
        for text in texts.to_pylist()
    ]
    codes = _build_normalization_table().take(
        np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
    )
    is_space = codes == ord(" ")
    is_extra_space = is_space & np.roll(is_space, 1)
    offsets = lengths_to_offsets(np.fromiter(map(len, decoded), np.int64))
    return codes[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


class PassageIndex:
    """A hash index of the q-grams of the items at ``item_indices``. Collisions only add candidate hits.

    A passage is identified by its start offset in ``codes``.
    """

    def __init__(
        self,
        codes: np.ndarray,
        item_indices: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        max_edits: np.ndarray,
        gram_chars: int,
        passage_chars: int = Decontamination.passage_chars,
    ):
        self._codes = codes
        self._starts = starts
        self._sizes = sizes
        self._budgets = max_edits
        self._gram_chars = gram_chars
        self._lengths = np.minimum(sizes, passage_chars)
        self._bounds = self._lengths + 1 - gram_chars * (max_edits + 1)
        self._least_bound = int(self._bounds[item_indices].min())
        self._most_edits = int(max_edits[item_indices].max())
        self._longest = int(self._lengths[item_indices].max())
        self._longest_item = int(sizes[item_indices].max())

        n_grams = sizes[item_indices] - gram_chars + 1
        items = np.repeat(item_indices, n_grams)
        positions = concat_ranges(0, n_grams)
        self._slot_bits = min(23, len(positions).bit_length() + 3)
        slots = self._slots(codes)[starts[items] + positions]
        n_entries = np.bincount(slots, minlength=1 << self._slot_bits)
        self._occupied = n_entries > 0
        self._slot_offsets = lengths_to_offsets(n_entries).astype(np.int32)
        # Adding a text position to an entry gives the item in the high 32 bits and the diagonal in the low 32 bits.
        self._entries = ((items << 32) + self._longest_item - positions)[
            np.argsort(slots)
        ]

    def search(self, codes: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Search normalized texts and yield matrices with one (text, passage, edit distance) column per match."""
        for hits, positions in self._hits(self._slots(codes), 0):
            items, passages, diagonals = self._dense_windows(
                self._dense_bands(hits), hits, positions
            )
            # A window may cross text boundaries; it is aligned separately within each text it overlaps.
            first = np.searchsorted(offsets[1:], diagonals, side="right")
            n_texts = (
                np.searchsorted(
                    offsets[:-1], diagonals + _DIAGONAL_STEP + self._lengths[items]
                )
                - first
            )
            texts = concat_ranges(first, n_texts)
            windows = lengths_to_segment_ids(n_texts)
            edits = np.zeros(len(texts), np.int64)
            for chunk_start in range(0, len(texts), _MAX_ALIGNMENTS):
                chunk = slice(chunk_start, chunk_start + _MAX_ALIGNMENTS)
                text, window = texts[chunk], windows[chunk]
                starts = offsets[text]
                ends = offsets[text + 1] - 1
                lengths = self._lengths[items[window]]
                edits[chunk] = self._align(
                    codes, starts, ends, passages[window], lengths, diagonals[window]
                )
            is_match = edits <= self._budgets[items[windows]]
            matches = Groups((texts[is_match] << 32) + passages[windows[is_match]])
            yield np.stack(
                [
                    matches.keys >> 32,
                    matches.keys & _LOW_HALF,
                    matches.reduce(np.minimum, edits[is_match]),
                ]
            )

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(0, len(codes) - self._gram_chars + 1), np.uint32)
        for offset in range(self._gram_chars):
            hashes += codes[offset : offset + len(hashes)]
            hashes *= _GRAM_MULTIPLIER
        hashes >>= 32 - self._slot_bits
        return hashes

    def _hits(
        self, slots: np.ndarray, base_offset: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield hits and their text positions in chunks that overlap so every match fits entirely within one."""
        positions = np.flatnonzero(self._occupied.take(slots))
        hit_slots = slots[positions].astype(np.int64)
        entry_starts = self._slot_offsets[hit_slots]
        n_entries = self._slot_offsets[1:][hit_slots] - entry_starts
        mid = len(slots) // 2
        overlap = self._longest + self._most_edits
        if n_entries.sum() > _MAX_HITS and mid > 2 * overlap:
            yield from self._hits(slots[: mid + overlap], base_offset)
            yield from self._hits(slots[mid:], base_offset + mid)
        else:
            positions = np.repeat(positions + base_offset, n_entries)
            yield self._entries[
                concat_ranges(entry_starts, n_entries)
            ] + positions, positions

    def _dense_bands(self, hits: np.ndarray) -> np.ndarray:
        """Return a packed (item, rounded first diagonal) key for each band that meets its q-gram threshold."""
        hits = np.sort(hits)
        # With hits sorted, a band contains n hits if the n-th, counting from its first, is close enough.
        nth_hits = hits[self._least_bound - 1 :]
        first = np.flatnonzero(nth_hits - hits[: len(nth_hits)] <= self._most_edits)
        items = hits[first] >> 32
        last = first + self._bounds[items] - 1
        is_dense = (last < len(hits)) & (
            hits.take(last, mode="clip") - hits[first] <= self._budgets[items]
        )
        return distinct(hits[first[is_dense]] // _DIAGONAL_STEP * _DIAGONAL_STEP)

    def _grams_in(
        self, bands: np.ndarray, hits: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return sorted, packed (band index, position in item) keys for the q-gram hits within ``bands``."""
        first = np.searchsorted(
            bands + _DIAGONAL_STEP + self._most_edits, hits, side="right"
        )
        in_band = np.flatnonzero(
            np.append(bands, np.iinfo(np.int64).max)[first] <= hits
        )
        first, hits = first[in_band], hits[in_band]
        n_bands = np.searchsorted(bands, hits, side="right") - first
        item_positions = positions[in_band] + self._longest_item - (hits & _LOW_HALF)
        return distinct(
            (concat_ranges(first, n_bands) << 32) + item_positions.repeat(n_bands)
        )

    def _dense_windows(
        self, bands: np.ndarray, hits: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the item, passage and first diagonal of each window in ``bands`` that meets the threshold alone."""
        grams = self._grams_in(bands, hits, positions)
        items = bands[grams >> 32] >> 32
        last = np.arange(len(grams)) + self._bounds[items] - 1
        # A window whose first hit is this q-gram starts after the previous hit and must include the n-th from here.
        band_bases = grams >> 32 << 32
        lengths = self._lengths[items]
        min_starts = np.maximum(
            band_bases, grams.take(last, mode="clip") + self._gram_chars - lengths
        )
        np.maximum(min_starts[1:], grams[:-1] + 1, out=min_starts[1:])
        max_starts = np.minimum(grams, band_bases + self._sizes[items] - lengths)
        windows = concat_ranges(
            min_starts, np.maximum(max_starts - min_starts + 1, 0) * (last < len(grams))
        )
        bands = bands[windows >> 32]
        shifts = windows & _LOW_HALF
        return (
            bands >> 32,
            self._starts[bands >> 32] + shifts,
            (bands & _LOW_HALF) - self._longest_item + shifts,
        )

    def _align(
        self,
        codes: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        passages: np.ndarray,
        lengths: np.ndarray,
        diagonals: np.ndarray,
    ) -> np.ndarray:
        """Return each passage's minimum edit distance to a substring of ``codes[start:end]`` near its diagonal.

        The alignment is banded, so distances above the largest edit limit may be overestimated.
        """
        width = _DIAGONAL_STEP + 2 * self._most_edits
        positions = np.arange(self._longest + width)[:, None] + (
            diagonals - self._most_edits
        )
        texts = np.where(
            (positions >= starts) & (positions < ends),
            codes.take(positions, mode="clip"),
            0,
        )
        patterns = self._codes.take(
            np.arange(self._longest)[:, None] + passages, mode="clip"
        )
        # Any run of insertions within the edit limit is a sum of these powers of two.
        gaps = [1 << power for power in range(self._most_edits.bit_length())]
        costs = np.zeros(
            (width, len(passages)), np.min_scalar_type(self._longest + width)
        )
        edits = np.zeros(len(passages), np.int64)
        for row, characters in enumerate(patterns):
            next_costs = costs + (texts[row : row + width] != characters)
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            for gap in gaps:
                np.minimum(
                    next_costs[gap:], next_costs[:-gap] + gap, out=next_costs[gap:]
                )
            costs = next_costs
            is_finished = lengths == row + 1
            edits[is_finished] = costs[:, is_finished].min(axis=0)
        return edits
