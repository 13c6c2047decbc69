"""Test GRU gradients and probability normalization, and check language model scores against unigram counts."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from landfall.llm import gru
from landfall.llm.gru import END, NetworkDimensions, Network
from landfall.llm.language_model import LanguageModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    split_lowercase_words,
    with_doc_ids,
)
from tests.support import rows

N_SYMBOLS = 7


@pytest.fixture
def network():
    layout = NetworkDimensions(3, np.array([0, 1, 3, N_SYMBOLS]))
    n_parameters = len(Network.initial(layout, np.ones(N_SYMBOLS), seed=0).parameters)
    return Network(layout, np.random.default_rng(0).normal(0, 0.7, n_parameters))


def test_backpropagation_matches_finite_differences(network):
    symbols = np.array([3, 1, 6, END, 2, 5, 5, 4, END])
    lengths = np.array([4, 5])
    inputs = np.array([END, *symbols])[:, None]
    targets = np.array([*symbols, -1])[:, None]
    gradient, _ = network.gradient(inputs, targets, np.zeros((3, 1)))

    def loss(delta):
        return (
            -Network(network.layout, network.parameters + delta)
            .log_probabilities(symbols, lengths)
            .mean()
        )

    numerical_gradient = [
        (loss(delta) - loss(-delta)) / 2e-6 for delta in np.eye(len(gradient)) * 1e-6
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-7)


def test_continuation_probabilities_sum_to_one(network):
    sequences = np.array(
        [(*prefix, END) for prefix in product(range(N_SYMBOLS), repeat=3)]
    )
    log_probs = network.log_probabilities(
        sequences.ravel(), np.full(len(sequences), 4)
    ).reshape(sequences.shape)
    assert np.exp(log_probs[:, :3].sum(axis=1)).sum() == pytest.approx(1)


def test_scores_are_independent_of_window_size_and_batching(network, monkeypatch):
    rng = np.random.default_rng(1)
    sequences = [
        np.append(rng.integers(1, N_SYMBOLS, length), END)
        for length in (90, 0, 31, 77, 5, 60)
    ]
    individual_scores = np.concatenate(
        [network.log_probabilities(seq, np.array([len(seq)])) for seq in sequences]
    )
    monkeypatch.setattr(gru, "_SYMBOLS_PER_WINDOW", 4)
    batched_scores = network.log_probabilities(
        np.concatenate(sequences), np.array([len(seq) for seq in sequences])
    )
    assert batched_scores == pytest.approx(individual_scores)


def test_counts_and_base_scores_match_reference_and_scores_ignore_partitioning(spark):
    generator = TextGenerator(2)
    values = with_doc_ids(
        EDGE_CASE_TEXTS * 2
        + [generator.prose(generator.randint(1, 200)) for _ in range(60)]
    )
    values += [values[-1], (None, "no id")]
    model = LanguageModel(turns=2, min_steps=5, block_bytes=30_000)
    input_df = documents(spark, values)
    actual = rows(model.score(input_df, col("doc_id") % 3 == 0))

    docs = [
        (n, n is not None and n % 3 == 0, [*split_lowercase_words(text), None])
        for n, text in values
    ]
    counts = Counter(
        token for _, held_out, tokens in docs if not held_out for token in tokens
    )
    total = counts.total()
    assert [row[:5] for row in actual] == [
        (n, held_out, len(tokens), sum(token in counts for token in tokens), total)
        for n, held_out, tokens in docs
    ]
    base = [
        sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        for *_, tokens in docs
    ]
    assert [row[5] for row in actual] == pytest.approx(base)
    assert all(-math.inf < row[6] < 0 for row in actual)
    repartitioned = rows(model.score(input_df.repartition(7), col("doc_id") % 3 == 0))
    assert [row[6] for row in repartitioned] == pytest.approx(
        [row[6] for row in actual], rel=1e-4
    )


def test_held_out_texts_score_higher_than_shuffled_copies(spark):
    generator = TextGenerator(3)
    cycle = [f"w{number}" for number in range(12)]
    texts = [(cycle * 6)[generator.randrange(12) :][:50] for _ in range(620)]
    texts += [generator.sample(text, len(text)) for text in texts[600:]]
    input_df = documents(spark, with_doc_ids(map(" ".join, texts)))
    scored_df = (
        LanguageModel(block_bytes=20_000)
        .score(input_df, col("doc_id") >= 600)
        .filter("held_out")
    )
    scores = rows(scored_df, "doc_id", "score", "base_score")
    for (_, ordered, ordered_base), (_, shuffled, shuffled_base) in zip(
        scores[:20], scores[20:], strict=True
    ):
        assert ordered_base == pytest.approx(shuffled_base)
        assert shuffled < ordered_base < 3 * ordered


def test_training_block_size_is_bounded_for_texts_without_spaces_or_ids(
    spark, monkeypatch
):
    generator, block_sizes = TextGenerator(4), []
    values = [
        (n if n % 3 else None, generator.prose(100).replace(" ", ""))
        for n in range(900)
    ]

    def get_block_size(block):
        return {"size": [sum(map(len, block.rows["text"].to_pylist()))]}

    def record_block_sizes(_model, blocks, _turn, _vocabulary, _layout, parameters):
        block_sizes.extend(
            size for (size,) in rows(blocks.map(get_block_size, "size long"))
        )
        return parameters

    monkeypatch.setattr(LanguageModel, "_train_turn", record_block_sizes)
    LanguageModel(block_bytes=40_000).score(documents(spark, values), lit(False))
    assert sum(block_sizes) == sum(len(text.encode()) for _, text in values)
    assert max(block_sizes) < 1.5 * 40_000


def test_scores_are_finite_without_training_rows(spark):
    scored_df = LanguageModel(turns=1).score(
        documents(spark, with_doc_ids(EDGE_CASE_TEXTS)), lit(True)
    )
    assert set(rows(scored_df, "n_known", "train_tokens", "base_score")) == {
        (0, 0, 0.0)
    }
    assert all(-math.inf < score < 0 for (score,) in rows(scored_df, "score"))
