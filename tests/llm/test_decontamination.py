"""Test decontamination against a brute-force alignment of every passage with every document."""

import re

import numpy as np
import pyarrow as pa
import pytest

from landfall.llm import decontamination
from landfall.llm.decontamination import Decontamination, PassageIndex, normalize
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, documents, with_doc_ids
from tests.support import make_df, physical_plan, rows

BENCHMARK_SCHEMA = "item_id bigint, text string"


def min_edit_distances(passages, text):
    """Return each passage's minimum edit distance to a substring of ``text``. Passages must have equal length."""
    codes = np.array([ord(character) for character in text])
    positions = np.arange(len(text) + 1)
    costs = np.zeros((len(passages), len(text) + 1), int)
    for characters in zip(*passages):
        mismatches = (
            codes != np.array([ord(character) for character in characters])[:, None]
        )
        next_costs = costs + 1
        next_costs[:, 1:] = np.minimum(next_costs[:, 1:], costs[:, :-1] + mismatches)
        costs = np.minimum.accumulate(next_costs - positions, axis=1) + positions
    return costs.min(axis=1)


def reference_contamination(texts, items, passage_chars):
    texts, items = (
        [" ".join(re.findall(r"[^\W_]+", text.lower())) for text in corpus]
        for corpus in (texts, items)
    )
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            starts = range(max(0, len(item) - passage_chars) + 1)
            distances = min_edit_distances(
                [item[start : start + passage_chars] for start in starts], text
            )
            length = min(passage_chars, len(item))
            if length >= 20 and (
                match_distances := [n for n in distances if n <= length // 10]
            ):
                yield doc_id, item_id, len(match_distances), min(
                    match_distances
                ) / length


def add_typos(generator, text, n_edits):
    """Return ``text`` with random character substitutions, insertions and deletions."""
    edit_types = generator.choice([[(1, 1), (0, 1), (1, 0)], [(0, 1)], [(1, 0)]])
    for _ in range(n_edits):
        position, (n_deleted, n_inserted) = generator.randrange(
            len(text)
        ), generator.choice(edit_types)
        text = text[:position] + "q" * n_inserted + text[position + n_deleted :]
    return text


@pytest.mark.parametrize("block_bytes", [10**6, 300])
def test_leaks_match_brute_force_alignment(spark, block_bytes):
    generator = TextGenerator(block_bytes)
    items = [generator.prose(n_words) for n_words in (1, 4, 5, 7, 10, 18, 30)] + [
        "ha " * 20
    ]
    texts = []
    for item in generator.choices(items, k=150):
        quote = add_typos(generator, item, generator.randint(0, len(item) // 6))
        texts.append(
            " ".join(
                [
                    generator.prose(generator.choice([0, 9])),
                    quote,
                    generator.prose(generator.choice([0, 9])),
                ]
            )
        )
    texts += [items[4][:30], items[4][30:]]
    decontaminator = Decontamination(passage_chars=80, block_bytes=block_bytes)
    leaks_df = decontaminator.leaks(
        documents(spark, with_doc_ids(texts)).sort("doc_id"),
        make_df(spark, BENCHMARK_SCHEMA, *with_doc_ids(items)),
    )
    assert rows(leaks_df) == list(reference_contamination(texts, items, 80)) != []


def test_detects_partial_quote_at_any_offset(spark):
    item = TextGenerator(1).prose(50)
    texts = [
        f"{'x' * 30} {item[start : start + 120]} {'y' * 30}"
        for start in range(len(item) - 119)
    ]
    docs_df = documents(spark, with_doc_ids(texts))
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, (7, item))
    assert rows(Decontamination().flag(docs_df, benchmark_df)) == [
        (n, True, [7], 0.0) for n in range(len(texts))
    ]
    assert Decontamination().filter(docs_df, benchmark_df).isEmpty()


@pytest.mark.parametrize("size", [30, 120])
def test_partial_quotes_with_typos_match_brute_force_alignment(spark, size):
    generator = TextGenerator(size)
    items = [generator.prose(25), generator.prose(40), "ha " * 50]
    texts = []
    for item in generator.choices(items, k=60):
        start = generator.randrange(len(item) - size)
        quote = add_typos(
            generator,
            item[start : start + size + generator.randint(-5, 20)],
            generator.randint(0, size // 6),
        )
        texts.append(
            " ".join(
                [
                    generator.prose(generator.choice([0, 5])),
                    quote,
                    generator.prose(generator.choice([0, 5])),
                ]
            )
        )
    docs_df = documents(spark, with_doc_ids(texts) * 2)
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, *with_doc_ids(items))
    leaks_df = Decontamination(passage_chars=size).leaks(docs_df, benchmark_df)
    assert rows(leaks_df) == list(reference_contamination(texts, items, size)) != []


def test_detection_is_robust_to_case_punctuation_and_edge_case_rows(spark):
    item = (
        "Which of the streets, if any, is called Große Straße? Answer: the third one."
    )
    benchmark_df = make_df(
        spark,
        BENCHMARK_SCHEMA,
        (1, item),
        (1, item),
        (2, item),
        (3, None),
        (4, ""),
        (5, "one"),
    )
    leaked_rows = [
        (100, item.upper().replace(" ", "!!\n")),
        (100, item),
        (100, item),
        (None, f"{'pad ' * 400_000}{item}"),
    ]
    docs_df = documents(spark, with_doc_ids(EDGE_CASE_TEXTS) + leaked_rows)
    expected_clean = [
        (doc_id, False, [], None) for doc_id in range(len(EDGE_CASE_TEXTS))
    ]
    assert rows(Decontamination().flag(docs_df, benchmark_df)) == expected_clean + [
        (n, True, [1, 2], 0.0) for n, _ in leaked_rows
    ]
    assert rows(Decontamination().filter(docs_df, benchmark_df)) == rows(
        documents(spark, with_doc_ids(EDGE_CASE_TEXTS))
    )


@pytest.mark.parametrize(("n_blocks", "shuffles"), [(1, False), (3, False), (6, True)])
def test_filter_keeps_clean_rows_and_shuffles_only_for_large_benchmark(
    spark, n_blocks, shuffles
):
    generator = TextGenerator(5)
    items = [generator.prose(12) for _ in range(12)]
    texts = [
        f"{generator.prose(5)} {add_typos(generator, item, generator.randint(0, 20))}"
        for item in items * 4
    ]
    docs_df = make_df(spark, "doc_id bigint, text string", *with_doc_ids(texts))
    decontaminator = Decontamination(
        block_bytes=len("".join(items).encode()) // n_blocks + 1
    )
    clean_df = decontaminator.filter(
        docs_df, make_df(spark, BENCHMARK_SCHEMA, *with_doc_ids(items))
    )
    leaked_ids = {
        doc_id
        for doc_id, *_ in reference_contamination(
            texts, items, decontaminator.passage_chars
        )
    }
    assert (
        leaked_ids
        and rows(clean_df)
        == [row for row in with_doc_ids(texts) if row[0] not in leaked_ids]
        != []
    )
    assert ("Exchange" in physical_plan(clean_df)) == shuffles


def test_empty_benchmark_flags_nothing(spark):
    flagged_df = Decontamination().flag(
        documents(spark, with_doc_ids(EDGE_CASE_TEXTS)),
        make_df(spark, BENCHMARK_SCHEMA),
    )
    assert rows(flagged_df, "contaminated") == [(False,)] * len(EDGE_CASE_TEXTS)


def test_chunked_hit_counting_finds_all_matches(monkeypatch):
    monkeypatch.setattr(decontamination, "_MAX_HITS", 50)
    generator = TextGenerator(4)
    passage = "".join(generator.choices("abcdefgh", k=60))
    texts = [
        f"{generator.prose(generator.randrange(9))} {add_typos(generator, passage, 6)}"
        for _ in range(300)
    ]
    codes, _ = normalize(pa.array([passage.encode()]))
    index = PassageIndex(
        codes, *(np.array([value]) for value in (0, 0, 60, 6)), gram_chars=8
    )
    matches = np.concatenate(
        list(index.search(*normalize(pa.array([text.encode() for text in texts])))),
        axis=1,
    )
    assert set(matches[0]) == set(range(300))
