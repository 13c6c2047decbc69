"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations

import pytest

from landfall.llm import jaccard
from landfall.llm.components import connected_components
from landfall.llm.jaccard import JaccardJoin
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    sort_rows,
    split_lowercase_words,
    with_doc_ids,
    word_ngrams,
)
from tests.support import make_df, rows


def shingle_set(text, width):
    words = split_lowercase_words(text)
    return frozenset(word_ngrams(words, min(width, len(words))) if words else ())


def reference_similar_pairs(sets, threshold):
    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a]
        and len(sets[a] & sets[b]) >= Fraction(str(threshold)) * len(sets[a] | sets[b])
    ]


def reference_components(sets, threshold):
    labels = list(range(len(sets)))
    for a, b in reference_similar_pairs(sets, threshold):
        min_label, max_label = sorted((labels[a], labels[b]))
        labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(sets[doc_id]), label, labels.count(label))
        for doc_id, label in enumerate(labels)
    ]


def generate_near_duplicates(seed):
    """Generate duplicates, near-duplicates around the threshold, edit chains and unrelated texts sharing a passage."""
    generator = TextGenerator(seed)
    texts = list(EDGE_CASE_TEXTS) * 2
    for _ in range(12):
        variants = [generator.prose(generator.randint(8, 120))]
        for _ in range(14):
            variants.append(
                generator.edited(
                    generator.choice([variants[0], variants[-1]]),
                    generator.randint(0, 4),
                )
            )
        texts += variants
    passage = generator.prose(60)
    texts += [
        f"{passage} {generator.prose(generator.randint(1, 30))}" for _ in range(40)
    ]
    generator.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "threshold"), [(5, 0.75), (2, 0.9)])
def test_components_match_all_pairs_reference(spark, width, threshold):
    texts = generate_near_duplicates(width)
    components_df = JaccardJoin(width, threshold, block_bytes=30_000).components(
        documents(spark, with_doc_ids(texts))
    )
    assert rows(components_df) == reference_components(
        [shingle_set(text, width) for text in texts], threshold
    )


@pytest.mark.usefixtures("as_if_large")
def test_bucket_tiling_preserves_all_links_between_distinct_sets(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_NODES_PER_TILE", 3)
    texts = generate_near_duplicates(1)
    sets = [shingle_set(text, 5) for text in texts]
    set_ids = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    links_df, members_df = JaccardJoin(block_bytes=50_000).links(
        documents(spark, with_doc_ids(texts))
    )
    assert rows(members_df) == with_doc_ids(set_ids)
    expected_pairs = [
        (a, b)
        for a, b in reference_similar_pairs(sets, 0.75)
        if (set_ids[a], set_ids[b]) == (a, b)
    ]
    assert rows(links_df) == [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in expected_pairs
    ]


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d e f g h", "a b c d e f g", "1 2 3 4 5 6 7", "1 2 3 4 5 6"]
    components_df = JaccardJoin().components(documents(spark, with_doc_ids(texts)))
    assert rows(components_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_deduplicate_keeps_one_full_row_per_group_with_null_and_duplicate_ids(spark):
    values = [
        (None, "copy"),
        (7, "Copy"),
        (7, "Copy"),
        (9, "copy"),
        (None, "own"),
        (None, "other"),
        (1, None),
        (2, ""),
    ]
    docs_df = documents(spark, values)
    deduplicated_df = JaccardJoin().deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id", "text") == sort_rows(
        [(7, "Copy"), (None, "own"), (None, "other"), (1, None), (2, "")]
    )


def test_long_chain_forms_single_component(spark):
    nodes = TextGenerator(0).sample(range(10_000), 300)
    labels_df = connected_components(
        make_df(spark, "a bigint, b bigint", *zip(nodes, nodes[1:]))
    )
    assert rows(labels_df) == [(node, min(nodes)) for node in sorted(nodes)[1:]]
