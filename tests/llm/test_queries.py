"""Test the queries against reference implementations, using production settings on a full exported corpus."""

import hashlib
import math
import zlib
from collections import Counter

import numpy as np
import pytest

from landfall.llm import queries
from landfall.sources.dataset import read_table
from tests.llm import (
    test_jaccard,
    test_lines,
    test_packing,
    test_quality,
    test_substrings,
)
from tests.llm.corpus import split_lowercase_words
from tests.support import rows


@pytest.fixture(scope="module")
def texts(spark, export) -> dict[int, str]:
    return dict(rows(read_table(spark, export, "documents"), "doc_id", "text"))


def test_jaccard_components(spark, export, texts):
    ids = list(texts)
    sets = [test_jaccard.shingle_set(text, 5) for text in texts.values()]
    expected = [
        (ids[n], size, ids[label], count)
        for n, size, label, count in test_jaccard.reference_components(sets, 0.75)
    ]
    assert rows(queries.jaccard_components(spark, export)) == expected


def test_substring_dedup(spark, export, texts):
    max_widths = test_substrings.longest_shared_windows(texts.items(), 13)
    assert rows(queries.substring_dedup(spark, export)) == [
        (
            doc_id,
            n_words,
            n_removed,
            hashlib.sha256(cleaned_text.encode()).hexdigest(),
            max_widths.get(doc_id, 0),
        )
        for doc_id, cleaned_text, n_words, n_removed, _ in test_substrings.reference_substring_dedup(
            texts.items(), 13
        )
    ]


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, export, texts
):
    tokens = {
        doc_id: [*split_lowercase_words(text), None] for doc_id, text in texts.items()
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token for doc_id in texts.keys() - held_out_ids for token in tokens[doc_id]
    )
    total = counts.total()
    scored = queries.language_model_scores(spark, export).collect()
    assert {row.doc_id: row.held_out for row in scored} == {
        doc_id: doc_id in held_out_ids for doc_id in texts
    }
    for row in scored:
        base = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens[row.doc_id]
        )
        assert (row.train_tokens, row.base_score) == (total, pytest.approx(base))
    held_out_rows = [row for row in scored if row.held_out]
    assert sum(row.score - row.base_score for row in held_out_rows) > 0.2 * sum(
        row.n_tokens for row in held_out_rows
    )


def test_host_quality_rules(spark, export, texts):
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    expected = [
        (doc_id, *map(test_quality.reference_text_stats(text).get, metrics))
        for doc_id, text in texts.items()
    ]
    assert (
        rows(queries.host_quality_rules(spark, export), "doc_id", *metrics) == expected
    )


def test_quality_scores_predict_held_out_labels(spark, export):
    labelled_df = (
        queries.quality_scores(spark, export)
        .filter("held_out")
        .join(read_table(spark, export, "labels"), "doc_id")
    )
    assert (
        np.mean(
            [
                predicted == label
                for predicted, label in rows(labelled_df, "predicted", "quality")
            ]
        )
        >= 0.98
    )


def test_packed_sequences(spark, export, texts):
    expected = [
        (doc_id, start, len(piece), zlib.crc32(np.array(piece, "<u4")), len(ids))
        for doc_id, ids in test_packing.token_ids_by_document(texts.items()).items()
        for start in range(0, len(ids), 1024)
        if (piece := ids[start : start + 1024])
    ]
    assert (
        rows(queries.packed_sequences(spark, export).drop("sequence_id", "offset"))
        == expected
    )


def test_line_dedup(spark, export):
    values = rows(read_table(spark, export, "documents"), "doc_id", "text", "source")
    expected = [
        (doc_id, text, n_removed)
        for doc_id, text, _, n_removed in test_lines.reference_line_dedup(values, 5)
    ]
    assert rows(queries.line_dedup(spark, export)) == expected


def test_benchmark_contamination_detects_items_contained_in_documents(
    spark, export, texts
):
    items = rows(read_table(spark, export, "benchmark"))
    expected = [
        (doc_id, [n for n, item in items if item.upper() in text.upper()])
        for doc_id, text in texts.items()
    ]
    assert (
        rows(queries.benchmark_contamination(spark, export), "doc_id", "item_ids")
        == expected
    )
