"""Test substring deduplication against a reference implementation that indexes every sliding window of words."""

from collections import defaultdict
from itertools import groupby

import pytest

from landfall.llm.substrings import SubstringDedup
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    sort_rows,
    with_doc_ids,
    word_ngrams,
    split_words,
)
from tests.support import rows


def doc_ids_by_window(values, width):
    index = defaultdict(set)
    for doc_id, text in values:
        for window in word_ngrams(split_words(text), width):
            index[window].add(float("inf") if doc_id is None else doc_id)
    return index


def longest_shared_windows(values, width):
    max_widths = {}
    while values:
        index = doc_ids_by_window(values, width)
        values = [
            row
            for row in values
            if any(
                len(index[window]) > 1
                for window in word_ngrams(split_words(row[1]), width)
            )
        ]
        max_widths |= {doc_id: width for doc_id, _ in values}
        width *= 2
    return max_widths


def reference_substring_dedup(values, width):
    index = doc_ids_by_window(values, width)
    for doc_id, text in values:
        words, removed_positions = split_words(text), set()
        for start, window in enumerate(word_ngrams(words, width)):
            if min(index[window]) < (float("inf") if doc_id is None else doc_id):
                removed_positions.update(range(start, start + width))
        runs = (
            list(run)
            for is_removed, run in groupby(
                range(len(words)), removed_positions.__contains__
            )
            if is_removed
        )
        spans = [(run[0], len(run)) for run in runs]
        cleaned_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield doc_id, cleaned_text, len(words), len(removed_positions), spans


@pytest.mark.parametrize(
    ("width", "first_level", "block_bytes"),
    [(13, 4, 9_000), (5, 1, 10**6), (8, 7, 40_000)],
)
def test_removed_words_and_longest_windows_match_reference(
    spark, width, first_level, block_bytes
):
    generator = TextGenerator(width)
    passages = [
        generator.prose(n) for n in (width - 1, width, width + 1, 2 * width, 60, 230)
    ]
    texts = (
        EDGE_CASE_TEXTS * 2
        + passages
        + [generator.edited(passages[-1], n) for n in range(8)]
    )
    texts += [
        " ".join(generator.choices([*passages, generator.prose(9), "\n"], k=3))
        for _ in range(40)
    ]
    texts += [" ".join(generator.choices("ab", k=30)) for _ in range(30)]
    intra_doc_repeat = generator.prose(20)
    texts.append(f"{intra_doc_repeat} {intra_doc_repeat}")
    generator.shuffle(texts)
    same_id_text = generator.prose(30)
    null_id_text = generator.prose(30)
    values = [
        *with_doc_ids(texts),
        (500, same_id_text),
        (500, same_id_text),
        (None, passages[-2]),
        (None, null_id_text),
        (None, null_id_text),
    ]

    cleaned_df, max_widths_df = SubstringDedup(
        width, first_level, block_bytes
    ).remove_repeats(documents(spark, values))
    assert rows(cleaned_df) == sort_rows(reference_substring_dedup(values, width))
    assert dict(rows(max_widths_df)) == longest_shared_windows(values, width)


def test_windows_do_not_cross_document_boundaries(spark):
    words = [f"w{number}" for number in range(14)]
    texts = [" ".join(words[:7]), " ".join(words[7:]), " ".join(words)]
    result = SubstringDedup().remove_repeats(
        documents(spark, with_doc_ids(texts)).coalesce(1).sort("doc_id")
    )
    assert rows(result.cleaned, "doc_id", "text") == with_doc_ids(texts)
