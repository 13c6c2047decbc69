"""Test license detection on synthetic documents with embedded license notices."""

import re

import pytest

from landfall.llm.license_templates import TEMPLATES
from landfall.llm.licenses import PROBE_SHINGLES, LicenseScan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_doc_ids,
    word_ngrams,
)
from tests.support import physical_plan, rows


def test_detects_each_template_at_any_alignment_without_reporting_similar_licenses(
    spark,
):
    generator = TextGenerator(0)
    cases = [
        (name, text, offset)
        for name, text in TEMPLATES
        for offset in (0, 9, 10, 11, 12)
    ]
    comments = [
        (text.upper().replace(" ", "\n# ", 2), offset) for _, text, offset in cases
    ]
    texts = [
        f"{generator.prose(offset)}\n# {comment}.\n{generator.prose(offset)}"
        for comment, offset in comments
    ]
    negatives = [
        *EDGE_CASE_TEXTS,
        "licensed under the old oak tree",
        "the Apache License is a license",
        generator.prose(5000),
    ]
    matches_df = LicenseScan().find(documents(spark, with_doc_ids(texts + negatives)))
    assert not re.search(
        "Python|Arrow|Pandas|CartesianProduct|NestedLoop", physical_plan(matches_df)
    )
    assert rows(matches_df) == [
        (doc_id, name, 1.0, offset, len(re.findall(r"\w+", text)))
        for doc_id, (name, text, offset) in enumerate(cases)
    ]


def test_detects_only_edited_notices_that_meet_containment_threshold(spark):
    generator = TextGenerator(1)
    template = " ".join(f"term{number}" for number in range(50))
    notices = [generator.edited(template, generator.randint(0, 9)) for _ in range(200)]
    texts = [
        f"{generator.prose(generator.randrange(20))} {notice} {generator.prose(5)}"
        for notice in notices
    ]
    shingles = set(word_ngrams(template.split(), 3))
    scores = [
        len(shingles & set(word_ngrams(notice.split(), 3))) / len(shingles)
        for notice in notices
    ]
    matches_df = LicenseScan([("own", template)]).find(
        documents(spark, with_doc_ids(texts))
    )
    assert rows(matches_df, "doc_id", "containment") == [
        (n, score) for n, score in enumerate(scores) if score >= 0.75
    ]


def test_reports_each_notice_in_a_document_and_ignores_scattered_shingles(spark):
    dual_licensed = "Licensed under the MIT License. Licensed under the Apache License, Version 2.0. All rights reserved."
    scattered = f"Licensed under the Apache License {TextGenerator(2).prose(50)} Apache License, Version 2.0"
    matches_df = LicenseScan().find(
        documents(spark, [(None, dual_licensed), (None, dual_licensed), (2, scattered)])
    )
    assert rows(matches_df, "doc_id", "first_word", "license") == [
        (None, 0, "MIT"),
        (None, 5, "Apache-2.0"),
        (None, 13, "LicenseRef-All-Rights-Reserved"),
    ]


def test_maximizes_rows_per_band_within_miss_probability_and_rejects_too_few_bands():
    scan = LicenseScan()
    for size in range(1, PROBE_SHINGLES + 1):
        n = scan.band_rows(size)
        assert (
            scan.miss_probability(size, n)
            <= scan.max_miss_probability
            < scan.miss_probability(size, n + 1)
        )
    with pytest.raises(ValueError, match="bands"):
        LicenseScan(bands=20)
