"""Test for data skew and row loss when a third of the corpus has the same document ID and text."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from landfall.llm import census
from landfall.llm.blocks import Blocks
from landfall.llm.census import Census
from landfall.llm.jaccard import JaccardJoin
from landfall.llm.language_model import LanguageModel
from landfall.llm.runtime import join_results, row_key, select_texts
from landfall.llm.substrings import SubstringDedup
from landfall.llm.tokens import Tokenization
from tests.llm import test_packing
from tests.llm.corpus import (
    TextGenerator,
    documents,
    sort_rows,
    with_doc_ids,
    split_words,
)
from tests.support import physical_plan, rows

N_OTHERS, N_REPEATS = 600, 300


@pytest.fixture(autouse=True)
def few_repeats_burden_a_task(monkeypatch):
    monkeypatch.setattr(census, "REPEAT_BYTES", 1000)


@pytest.fixture(scope="module")
def values():
    generator = TextGenerator(0)
    return (
        with_doc_ids(generator.prose(20) for _ in range(N_OTHERS))
        + [(None, generator.prose(20))] * N_REPEATS
    )


def test_duplicate_rows_get_distinct_copy_numbers(spark):
    counts = {(None, None): 50, (1, "a"): 49, (1, "b"): 2, (2, "a"): 1}
    corpus_stats = Census.of(select_texts(documents(spark, Counter(counts).elements())))
    assert (corpus_stats.n_rows, corpus_stats.n_bytes) == (102, 52)
    assert rows(corpus_stats.texts) == sort_rows(
        (doc_id, (text or "").encode(), copy_no if count > 1 else None)
        for (doc_id, text), count in counts.items()
        for copy_no in range(count)
    )


def test_duplicate_rows_do_not_skew_blocks(spark, values):
    blocks = Blocks.of(select_texts(documents(spark, values)), block_bytes=10_000)
    sizes = [
        size
        for (size,) in rows(
            blocks.map(lambda block: {"size": [len(block.rows)]}, "size long")
        )
    ]
    assert sum(sizes) == len(values) and max(sizes) < N_REPEATS / 2


def test_duplicate_rows_do_not_skew_pools(spark, values):
    def get_sizes(pool):
        return {"n_pieces": [len(pool.pieces)], "n_ids": [len(pool.ids)]}

    sizes_df = Tokenization(pool_pieces=100).map_pools(
        documents(spark, values), get_sizes, "n_pieces long, n_ids long"
    )
    n_pieces, n_ids = zip(*rows(sizes_df))
    ids_by_doc = test_packing.token_ids_by_document(values)
    assert (
        sum(n_ids) == sum(len(ids_by_doc[doc_id]) for doc_id, _ in values)
        and max(n_pieces) < N_REPEATS / 2
    )


def test_deduplication_keeps_one_copy_of_duplicate_rows(spark, values):
    deduplicated_df = JaccardJoin(block_bytes=30_000).deduplicate(
        documents(spark, values)
    )
    assert rows(deduplicated_df, "doc_id", "text") == values[: N_OTHERS + 1]


def test_deduplication_is_order_independent_and_drops_duplicates_before_shuffle(spark):
    duplicates = [(1, "text", f"site{n}") for n in range(30)]
    keys_df = documents(spark, duplicates[:1]).select(row_key())
    forward_df, reversed_df = (
        join_results(documents(spark, docs), keys_df, "left_semi", True)
        for docs in (duplicates, duplicates[::-1])
    )
    assert (
        rows(forward_df, "row.source") == rows(reversed_df, "row.source")
        and forward_df.count() == 1
    )
    assert "row_number(), 1, Partial" in physical_plan(forward_df)


def test_substring_dedup_preserves_duplicate_rows_across_blocks(spark, values):
    cleaned_df = (
        SubstringDedup(block_bytes=30_000)
        .remove_repeats(documents(spark, values))
        .cleaned
    )
    assert rows(cleaned_df, "doc_id", "text") == values


def test_language_model_trains_on_and_scores_every_duplicate_row(spark, values):
    model = LanguageModel(turns=2, min_steps=2, block_bytes=30_000)
    scored_df = model.score(documents(spark, values), held_out=lit(False))
    n_tokens = sum(len(split_words(text)) + 1 for _, text in values)
    assert rows(scored_df, "doc_id", "train_tokens") == [
        (doc_id, n_tokens) for doc_id, _ in values
    ]
