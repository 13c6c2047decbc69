"""Vectorized word splitting for batches of texts, with words represented as UTF-8 byte offsets."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landfall.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_column,
    flatten_binary,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    hash_spans,
)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of ASCII whitespace bytes."""
    return (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))


class Words:
    """The words of a binary column, indexed consecutively across all of its texts.

    ``data`` holds the newline-terminated texts, which start at ``text_offsets``. Word ``i`` spans
    ``lengths[i]`` bytes from ``starts[i]``. Text ``t`` contains ``counts[t]`` words from index ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, lower_ascii: bool = False):
        terminated = pc.binary_join_element_wise(
            texts, pa.scalar(b"", texts.type), pa.scalar(b"\n", texts.type)
        )
        self.data, self.text_offsets = flatten_binary(terminated)
        if lower_ascii:
            is_upper = (self.data >= ord("A")) & (self.data <= ord("Z"))
            self.data = self.data + is_upper * np.uint8(ord("a") - ord("A"))
        boundaries = np.flatnonzero(np.diff(is_whitespace(self.data), prepend=True))
        self.starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - self.starts
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return hash_spans(self.data, self.starts, self.lengths)

    @cached_property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return lengths_to_segment_ids(self.counts).astype(np.int32)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean ``values`` within each text."""
        return np.diff(lengths_to_offsets(values)[self.offsets])

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that lies within a single text."""
        end_text_indices = self.text_numbers[width - 1 :]
        return np.flatnonzero(
            self.text_numbers[: len(end_text_indices)] == end_text_indices
        )

    def window_hashes(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Hash the window of ``width`` words at each index in ``starts``."""
        hashes = self.hashes[starts]
        for offset in range(1, width):
            hashes *= GOLDEN_GAMMA
            hashes += self.hashes[offset:][starts]
        return mix64(hashes)

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Rebuild each text from the words selected by ``mask``, separated by single spaces."""
        starts = self.starts[mask]
        lengths = self.lengths[mask]
        text_indices = self.text_numbers[mask]
        buffer = self.data.copy()
        buffer[starts + lengths] = ord(" ")
        lengths[:-1] += text_indices[1:] == text_indices[:-1]
        deltas = np.zeros(len(buffer) + 1, np.int8)
        deltas[starts] = 1
        deltas[starts + lengths] -= 1
        byte_mask = np.cumsum(deltas[:-1], dtype=np.int8).view(bool)
        return to_binary_column(
            buffer[byte_mask],
            lengths_to_offsets(lengths)[lengths_to_offsets(self.per_text(mask))],
        )
