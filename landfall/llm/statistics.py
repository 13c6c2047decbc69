"""Document-level text statistics used by the quality rules and the classifier."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from landfall.llm.arrays import Groups, combine, window_coverage_mask, hash_spans
from landfall.llm.runtime import map_texts, select_texts
from landfall.llm.words import Words

REPEAT_WINDOW_WORDS = 5
SHORT_WORD_BYTES = 3

# Disjoint byte classes to count.
_BYTE_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_stops": b".,;:",
    "n_exclamations": b"!?",
    "n_continuation_bytes": bytes(range(0x80, 0xC0)),
}
_CLASS_OF_BYTE = np.full(256, len(_BYTE_CLASSES), np.uint8)
for _number, _members in enumerate(_BYTE_CLASSES.values()):
    _CLASS_OF_BYTE[list(_members)] = _number

TEXT_METRICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_capitals": "letters from A to Z",
    "n_digits": "ASCII digits",
    "n_stops": "full stops, commas, colons and semicolons",
    "n_exclamations": "exclamation and question marks",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in five-word windows that occur twice or more, the first time included",
    "n_distinct_words": "different words",
    "n_doubled_words": "words that equal the word before them",
    "n_short_words": "words of up to three bytes",
}


def compute_text_statistics(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return ``doc_id``, ``extra_cols`` and the ``TEXT_METRICS`` per row. Metrics are 0 for null or blank text."""
    texts = select_texts(documents, *extra_cols)
    columns = [f"{name} {dtype}" for name, dtype in texts.dtypes if name != "text"] + [
        f"{n} long" for n in TEXT_METRICS
    ]
    return map_texts(
        texts, lambda batch: compute_batch_statistics(batch["text"]), ", ".join(columns)
    )


def compute_batch_statistics(batch: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``TEXT_METRICS`` for each text in a binary column."""
    words = Words(batch)
    counts = _count_bytes(words)
    text_indices = words.text_numbers.astype(np.uint64)
    word_keys = combine(text_indices, words.hashes)
    starts = words.window_starts(REPEAT_WINDOW_WORDS)
    windows = Groups(
        combine(text_indices[starts], words.window_hashes(starts, REPEAT_WINDOW_WORDS))
    )
    repeat_starts = starts[windows.sizes()[windows.index] > 1]
    doubled_text_indices = words.text_numbers[1:][word_keys[1:] == word_keys[:-1]]
    return {
        **counts,
        **_count_lines(words),
        "n_words": words.counts,
        "word_chars": words.per_text(words.lengths) - counts["n_continuation_bytes"],
        "n_repeat_words": words.per_text(
            window_coverage_mask(repeat_starts, REPEAT_WINDOW_WORDS, len(words))
        ),
        "n_distinct_words": _count_distinct_per_text(
            word_keys, words.text_numbers, len(batch)
        ),
        "n_doubled_words": np.bincount(doubled_text_indices, minlength=len(batch)),
        "n_short_words": words.per_text(words.lengths <= SHORT_WORD_BYTES),
    }


def _count_bytes(words: Words) -> dict[str, np.ndarray]:
    classes = _CLASS_OF_BYTE.take(words.data)
    positions = np.flatnonzero(classes < len(_BYTE_CLASSES))
    matched_classes = classes[positions]
    return {
        name: np.diff(
            np.searchsorted(positions[matched_classes == class_id], words.text_offsets)
        )
        for class_id, name in enumerate(_BYTE_CLASSES)
    }


def _count_lines(words: Words) -> dict[str, np.ndarray]:
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    first_words = np.searchsorted(words.starts, starts)
    has_words = np.searchsorted(words.starts, ends) > first_words
    text_indices = words.text_numbers[first_words[has_words]]
    line_keys = combine(
        text_indices.astype(np.uint64),
        hash_spans(words.data, starts[has_words], (ends - starts)[has_words]),
    )
    n_lines = np.bincount(text_indices, minlength=len(words.counts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - _count_distinct_per_text(line_keys, text_indices, len(n_lines)),
    }


def _count_distinct_per_text(
    text_scoped_keys: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    return np.bincount(
        Groups(text_scoped_keys).reduce(np.minimum, text_indices), minlength=n_texts
    )
