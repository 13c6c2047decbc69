"""Substring deduplication: remove passages that also occur in an earlier document, using prefix doubling.

A window can occur in two documents only if all of its sub-windows do. So only the first level, which uses
short windows and short hashes, scans every word. Each later level doubles the length of the remaining
candidates, identifying a window by the hashes of its two halves. One step overlaps the halves to reach the
removal threshold exactly. Doubling then continues until no candidates remain, which measures each document's
longest shared passage.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, get, lit, size

from landfall.llm.arrays import (
    GOLDEN_GAMMA,
    Groups,
    combine,
    window_coverage_mask,
    to_list_column,
    lengths_to_offsets,
    concat_ranges,
)
from landfall.llm.blocks import BLOCK_BYTES, Block, Blocks, Values
from landfall.llm.runtime import Columns, stored, select_texts
from landfall.llm.words import Words

# Bit flags in a window's lookup result: (1) it occurs in a document earlier than any containing it in the
# requesting block; (2) it starts a shared passage, because it begins a text or its preceding word varies.
_EARLIER_ELSEWHERE, _OPENS_PASSAGE = 1, 2
_VARIOUS_WORDS = 0
_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
_MAX_DOC_ID = np.iinfo(np.int64).max

_CLEANED_SCHEMA = """
    doc_id long, text binary, n_words long, n_removed long,
    removed_spans array<struct<first_word: long, n_words: long>>, extensions array<array<long>>"""


class SubstringDedupResult(NamedTuple):
    """Result of substring deduplication.

    Attributes:
        cleaned: one row per input row, with ``doc_id``, ``text`` (the remaining words joined by single
            spaces), ``n_words``, ``n_removed`` and ``removed_spans``.
        longest: one row per ``doc_id`` that shares a window with another document, with its
            ``longest_shared_window``, rounded down to the window length times a power of two.
    """

    cleaned: DataFrame
    longest: DataFrame


@dataclass(frozen=True)
class _WindowLevel:
    """A block's candidate windows of a given length."""

    words: Words
    starts: np.ndarray
    windows: Groups
    doc_ids: np.ndarray


@dataclass(frozen=True)
class SubstringDedup:
    """Removes each word in a window of ``window_words`` that also occurs in a document with a smaller id."""

    window_words: int = 13
    first_level_words: int = 4
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if not 1 <= self.first_level_words < self.window_words:
            raise ValueError(
                "The first level needs at least one word, and fewer than a window"
            )

    def remove_repeats(self, documents: DataFrame) -> SubstringDedupResult:
        """Remove duplicate passages from every row. Null text becomes an empty string.

        Windows are matched against the original input, and repeats within a document are kept. Rows with the
        same id are not deduplicated against each other, and null ids sort last.
        """
        blocks = Blocks.of(select_texts(documents), self.block_bytes)
        prior_results = None
        for length in self._lengths[:-1]:
            requests = blocks.ask(
                partial(self._ask_if_shared, length),
                {"key": "u4", "shared": "?"},
                prior_results,
            )
            # A dedicated shuffle lets all later levels reuse this level's results without recomputing them.
            results = requests.answer(_is_shared, length, "?").repartition("block")
            prior_results = (
                results if prior_results is None else prior_results.union(results)
            )
        prior_results = stored(prior_results)

        fields = {"key": "u8", "shared": "?", "first_id": "i8", "word_before": "u4"}
        flags = blocks.ask(self._ask_who_is_first, fields, prior_results).answer(
            _compute_duplicate_flags, self.window_words, "u1"
        )
        deduplicated = stored(
            blocks.map(self._cut, _CLEANED_SCHEMA, prior_results.union(flags))
        )
        cleaned = deduplicated.drop("extensions").withColumn(
            "text", col("text").cast("string")
        )
        return SubstringDedupResult(cleaned, self._longest_windows(deduplicated))

    @property
    def _lengths(self) -> list[int]:
        lengths = [self.first_level_words]
        while lengths[-1] < self.window_words:
            lengths.append(min(2 * lengths[-1], self.window_words))
        return lengths

    def _level(self, block: Block, target_length: int) -> _WindowLevel:
        """Rebuild the block's candidate windows of ``target_length`` from the lookup results for shorter windows."""
        words = Words(block.rows["text"])
        lengths = [length for length in self._lengths if length <= target_length]
        starts = words.window_starts(lengths[0])
        hashes = words.window_hashes(starts, lengths[0])
        for length, next_length in zip(lengths, lengths[1:]):
            is_shared = block.answer(length, "?")[Groups(hashes).index]
            starts = starts[is_shared]
            hashes = hashes[is_shared]
            shift = next_length - length
            text_indices = words.text_numbers[starts]
            is_contiguous = (starts[shift:] - starts[:-shift] == shift) & (
                text_indices[shift:] == text_indices[:-shift]
            )
            left = np.flatnonzero(is_contiguous)
            starts = starts[left]
            hashes = combine(hashes[left], hashes[left + shift])
        doc_ids = block.rows["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()
        return _WindowLevel(
            words, starts, Groups(hashes), doc_ids[words.text_numbers[starts]]
        )

    def _ask_if_shared(self, length: int, block: Block) -> Values:
        level = self._level(block, length)
        return {
            "key": level.windows.keys,
            "shared": level.windows.varies(level.doc_ids),
        }

    def _ask_who_is_first(self, block: Block) -> Values:
        level = self._level(block, self.window_words)
        words, windows = level.words, level.windows
        is_text_start = level.starts == words.offsets[words.text_numbers[level.starts]]
        prev_hashes = np.where(
            is_text_start, _VARIOUS_WORDS, words.hashes[level.starts - 1] | 1
        )
        return {
            "key": windows.keys,
            "shared": windows.varies(level.doc_ids),
            "first_id": windows.reduce(np.minimum, level.doc_ids),
            "word_before": np.where(
                windows.varies(prev_hashes),
                _VARIOUS_WORDS,
                windows.reduce(np.minimum, prev_hashes),
            ),
        }

    def _cut(self, block: Block) -> Columns:
        level = self._level(block, self.window_words)
        words, windows = level.words, level.windows
        flags = block.answer(self.window_words, "u1")[windows.index]
        earlier_in_block = (
            windows.reduce(np.minimum, level.doc_ids)[windows.index] < level.doc_ids
        )
        removed = window_coverage_mask(
            level.starts[earlier_in_block | (flags & _EARLIER_ELSEWHERE > 0)],
            self.window_words,
            len(words),
        )
        return {
            "doc_id": block.rows["doc_id"],
            "text": words.joined(~removed),
            "n_words": words.counts,
            "n_removed": words.per_text(removed),
            "removed_spans": _mask_to_spans(words, removed),
            "extensions": self._extensions(
                words, level.starts[flags & _OPENS_PASSAGE > 0]
            ),
        }

    def _extensions(self, words: Words, starts: np.ndarray) -> pa.Array:
        """Hash the window at each start, and each doubling of it that fits in the text, grouped by text.

        Two documents that share a long window also share one of the same length at the start of their common
        passage, so only these few start positions need to be extended.
        """
        # Polynomial hash over adjacent word pairs, so any span's hash can be derived from two prefix sums.
        powers, inverses = (
            np.cumprod(np.full(len(words), base)).view(np.int64)
            for base in (GOLDEN_GAMMA, _GOLDEN_GAMMA_INVERSE)
        )
        prefix_sums = lengths_to_offsets(
            combine(words.hashes[:-1], words.hashes[1:]).view(np.int64) * powers[:-1]
        )

        def hash_windows(positions: np.ndarray, levels: np.ndarray) -> np.ndarray:
            return (
                prefix_sums[positions + (self.window_words << levels) - 1]
                - prefix_sums[positions]
            ) * inverses[positions]

        text_indices = words.text_numbers[starts]
        _, n_levels = np.frexp(
            (words.offsets[text_indices + 1] - starts) // self.window_words
        )
        # Deduplicate starts in repetitive texts: if their longest windows match, all shorter ones do too.
        groups = Groups(
            combine(
                text_indices.astype(np.uint64),
                hash_windows(starts, n_levels - 1).view(np.uint64),
            )
        )
        first_indices = np.sort(groups.reduce(np.minimum, np.arange(len(starts))))
        starts = starts[first_indices]
        text_indices = text_indices[first_indices]
        n_levels = n_levels[first_indices]
        hashes_per_start = to_list_column(
            hash_windows(starts.repeat(n_levels), concat_ranges(0, n_levels)), n_levels
        )
        return to_list_column(
            hashes_per_start, np.bincount(text_indices, minlength=len(words.counts))
        )

    def _longest_windows(self, deduplicated: DataFrame) -> DataFrame:
        doc_id = coalesce("doc_id", lit(_MAX_DOC_ID))
        matches = deduplicated.select("doc_id", explode("extensions").alias("hashes"))
        match_lengths = matches.select(
            "doc_id", lit(self.window_words).cast("long").alias("length")
        )
        level = 0
        while not matches.isEmpty():
            level += 1
            candidates = matches.filter(size("hashes") > level).withColumn(
                "window", get("hashes", level)
            )
            window_flags = candidates.groupBy("window").agg(
                (F.min(doc_id) < F.max(doc_id)).alias("shared")
            )
            # The shared windows grow with the corpus, so they are never broadcast.
            matches = stored(
                candidates.join(
                    stored(window_flags.filter("shared")).hint("merge"),
                    "window",
                    "left_semi",
                )
            )
            match_lengths = match_lengths.union(
                matches.select("doc_id", lit(self.window_words << level))
            )
        return match_lengths.groupBy("doc_id").agg(
            F.max("length").alias("longest_shared_window")
        )


def _is_shared(windows: Groups, values: Values) -> np.ndarray:
    return values["shared"] | (windows.sizes() > 1)[windows.index]


def _compute_duplicate_flags(windows: Groups, values: Values) -> np.ndarray:
    first_ids = values["first_id"]
    prev_hashes = values["word_before"]
    is_shared = windows.varies(first_ids) | windows.reduce(
        np.logical_or, values["shared"]
    )
    is_passage_start = is_shared & (
        windows.varies(prev_hashes)
        | (windows.reduce(np.minimum, prev_hashes) == _VARIOUS_WORDS)
    )
    occurs_earlier = windows.reduce(np.minimum, first_ids)[windows.index] < first_ids
    return (
        _EARLIER_ELSEWHERE * occurs_earlier
        + _OPENS_PASSAGE * is_passage_start[windows.index]
    )


def _mask_to_spans(words: Words, mask: np.ndarray) -> pa.Array:
    """Return each text's contiguous spans of words selected by ``mask``."""
    continues_span = np.zeros(len(words) + 1, bool)
    continues_span[1:-1] = (
        mask[1:] & mask[:-1] & (words.text_numbers[1:] == words.text_numbers[:-1])
    )
    first = np.flatnonzero(mask & ~continues_span[:-1])
    last = np.flatnonzero(mask & ~continues_span[1:])
    text_indices = words.text_numbers[first]
    spans = pa.StructArray.from_arrays(
        [first - words.offsets[text_indices], last - first + 1],
        ["first_word", "n_words"],
    )
    return to_list_column(spans, np.bincount(text_indices, minlength=len(words.counts)))
