"""Test text statistics, host quality rules and the quality classifier."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from landfall.llm import classifier
from landfall.llm.classifier import (
    FourierFeatures,
    QualityClassifier,
    fit_isotonic_curve,
)
from landfall.llm.host_rules import BetaPrior, HostRules
from landfall.llm.hosts import extract_host
from landfall.llm.statistics import TEXT_METRICS, compute_text_statistics
from landfall.sources.storage import store
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_doc_ids,
    word_ngrams,
    split_words,
)
from tests.support import make_df, physical_plan, rows

LABEL_SCHEMA = "doc_id bigint, quality int"


def reference_text_stats(text):
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = word_ngrams(words, 5)
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_capitals": sum("A" <= character <= "Z" for character in text),
        "n_digits": sum("0" <= character <= "9" for character in text),
        "n_stops": sum(character in ".,;:" for character in text),
        "n_exclamations": sum(character in "!?" for character in text),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + n
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for n in range(5)
            }
        ),
        "n_distinct_words": len(set(words)),
        "n_doubled_words": sum(
            word == next_word for word, next_word in zip(words, words[1:])
        ),
        "n_short_words": sum(len(word.encode()) <= 3 for word in words),
    }


def generate_low_quality_text(generator):
    """Generate text with one random defect: excess symbols, all-caps exclamations or a repeated phrase."""
    words = generator.prose(generator.randint(20, 200)).split()
    return " ".join(
        generator.choice(
            [
                [f"{w}***" for w in words],
                [f"{w.upper()}!!" for w in words],
                words[:6] * 20,
            ]
        )
    )


def test_text_statistics_match_reference(spark):
    generator, parts = TextGenerator(0), [
        "a ",
        "a ",
        "b\n",
        "b\n",
        "\n",
        " ",
        "É#7.",
        "long-long-long-word! ",
        "\r\n",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(generator.choices(parts, k=generator.randint(0, 80)))
        for _ in range(300)
    ]
    stats_df = (
        compute_text_statistics(documents(spark, with_doc_ids(texts)))
        .sort("doc_id")
        .select(*TEXT_METRICS)
    )
    assert [row.asDict() for row in stats_df.collect()] == [
        reference_text_stats(text) for text in texts
    ]


def test_extracts_host_from_urls_and_bare_hostnames(spark):
    hosts = {
        "HTTPS://me@www.Example.org:80/a?b": "example.org",
        "src7": "src7",
        "a.b/c": "a.b",
        " ": None,
        None: None,
    }
    assert (
        dict(
            make_df(spark, "source string", *zip(hosts))
            .select("source", extract_host("source"))
            .collect()
        )
        == hosts
    )


def test_base_rule_thresholds_are_inclusive(spark):
    def make_text(n_words, repeated_phrase=""):
        return " ".join([repeated_phrase, *map(str, range(n_words)), repeated_phrase])

    texts = [
        make_text(9),
        make_text(10),
        make_text(40, "a b c d e"),
        make_text(39, "a b c d e"),
        None,
    ]
    result_df = HostRules().judge(documents(spark, with_doc_ids(texts)))
    failed = [True, False, False, True, True]
    assert rows(result_df, "doc_id", "base_failed", "kept") == [
        (n, fails, not fails) for n, fails in enumerate(failed)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_drops_clean_pages_from_large_low_quality_host_but_not_small_host(spark):
    generator = TextGenerator(1)
    page_counts = {f"good{n}": (45 - n % 4, 5 + n % 4) for n in range(20)}
    page_counts |= {"spam": (10, 40), "small": (1, 2), None: (1, 30)}
    values = [
        (
            generator.prose(30) if is_clean else generate_low_quality_text(generator),
            host,
        )
        for host, (n_clean, n_low_quality) in page_counts.items()
        for is_clean in [True] * n_clean + [False] * n_low_quality
    ]
    result_df = HostRules().judge(
        documents(spark, [(n or None, *value) for n, value in enumerate(values)])
    )
    counts = Counter(rows(result_df, "host", "kept"))
    assert counts.total() == len(values)
    assert {host: counts[host, True] for host in page_counts} == {
        host: n for host, (n, _) in page_counts.items()
    } | {"spam": 0}


def test_beta_prior_fit_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 8000)
    failures = rng.binomial(sizes, rng.beta(3, 12, len(sizes)))
    prior = BetaPrior.fit(
        make_df(
            spark, "host_documents bigint, host_failures bigint", *zip(sizes, failures)
        )
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 15), rel=0.1)


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    features = FourierFeatures.draw(np.full(3, 2.0), 20_000, seed=0)(
        pa.array(points.tolist())
    )[:, :-1]
    kernel = np.exp(-(((points[:, None] - points) / 2) ** 2).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_isotonic_regression_pools_adjacent_violators():
    knots, probabilities = fit_isotonic_curve(
        [(0.0, 0, 2), (0.2, 1, 1), (0.9, 1, 3), (2.0, 2, 2)]
    )
    assert (list(knots), list(probabilities)) == (
        pytest.approx([0, 0.275, 1]),
        [0, 0.5, 1],
    )


def test_classifier_is_accurate_and_calibrated_on_unlabelled_documents_despite_label_noise(
    spark,
):
    generator = TextGenerator(2)
    true_labels = [int(generator.random() < 0.7) for _ in range(3000)]
    texts = [
        (
            generator.prose(generator.randint(20, 200))
            if label
            else generate_low_quality_text(generator)
        )
        for label in true_labels
    ]
    labels = [
        (n, label ^ (generator.random() < 0.1))
        for n, label in enumerate(true_labels[:2400])
    ]
    labels = make_df(
        spark,
        LABEL_SCHEMA,
        *labels,
        *labels[:5],
        (None, 1),
        (2400, None),
        (2401, 7),
        (10**9, 0),
    )
    scored = rows(
        QualityClassifier().classify(
            documents(spark, with_doc_ids(texts + EDGE_CASE_TEXTS)), labels
        )
    )

    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in scored
    )
    assert len(scored) == len(texts + EDGE_CASE_TEXTS)
    assert (
        np.mean([predicted == true_labels[n] for n, _, predicted in scored[2400:3000]])
        > 0.99
    )
    assert np.mean(
        [score for n, score, _ in scored[2400:3000] if true_labels[n]]
    ) == pytest.approx(0.9, abs=0.03)


def test_fitted_model_scores_unseen_documents(spark):
    generator = TextGenerator(3)
    texts = [
        (
            generator.prose(generator.randint(20, 200))
            if n % 2
            else generate_low_quality_text(generator)
        )
        for n in range(100)
    ]
    labels_df = make_df(spark, LABEL_SCHEMA, *[(n, n % 2) for n in range(100)])
    model = QualityClassifier().fit(documents(spark, with_doc_ids(texts)), labels_df)
    scored_df = model.score(
        documents(
            spark,
            [(1, generate_low_quality_text(generator)), (None, generator.prose(90))],
        )
    )
    assert rows(scored_df, "doc_id", "predicted") == [(1, 0), (None, 1)]


def test_filter_matches_predictions_in_batch_and_streaming_without_shuffle(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(classifier, "_LABEL_BUCKETS", 64)
    generator = TextGenerator(4)
    texts = [
        (
            generator.prose(generator.randint(20, 200))
            if n % 2
            else generate_low_quality_text(generator)
        )
        for n in range(150)
    ]
    input_df = store(
        documents(spark, with_doc_ids(texts + EDGE_CASE_TEXTS)), folder / "documents"
    )
    labels_df = make_df(
        spark, "doc_id int, quality int", *[(n, n % 2) for n in range(60)]
    )
    model = QualityClassifier().fit(input_df, labels_df)
    scored = rows(QualityClassifier().classify(input_df, labels_df))
    assert np.array(rows(model.score(input_df))) == pytest.approx(np.array(scored))

    expected = [
        row for row, (_, _, predicted) in zip(rows(input_df), scored) if predicted
    ]
    assert 0 < len(expected) < len(scored)
    assert rows(model.filter(input_df)) == expected and "Exchange" not in physical_plan(
        model.filter(input_df)
    )
    stream_df = spark.readStream.schema(input_df.schema).parquet(
        (folder / "documents").pattern
    )
    stream_writer = model.filter(stream_df).writeStream.trigger(availableNow=True)
    stream_writer.start(
        (folder / "kept").path, checkpointLocation=(folder / "state").path
    ).awaitTermination()
    assert rows(spark.read.parquet((folder / "kept").pattern)) == expected


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(3, 1)], 1.0), ([(3, 0), (5, 0)], 0.0)]
)
def test_score_is_constant_with_empty_or_single_class_labels(spark, labels, score):
    scored_df = QualityClassifier().classify(
        documents(spark, with_doc_ids(EDGE_CASE_TEXTS)),
        make_df(spark, LABEL_SCHEMA, *labels),
    )
    assert rows(scored_df, "score") == [(score,)] * len(EDGE_CASE_TEXTS)
