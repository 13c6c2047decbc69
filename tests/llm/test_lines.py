"""Test line deduplication against a reference implementation that uses exact distinct site counts."""

from collections import defaultdict

import pytest

from landfall.llm.lines import LineDedup
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, documents, sort_rows
from tests.support import rows

WHITESPACE = " \t\v\f\r"


def reference_line_dedup(values, min_sites):
    sites_by_line = defaultdict(set)
    for _, text, site in values:
        for line in (text or "").split("\n"):
            if site and line.strip(WHITESPACE):
                sites_by_line[line.strip(WHITESPACE)].add(site)
    for doc_id, text, site in values:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(sites_by_line[line.strip(WHITESPACE)]) < min_sites
        ]
        yield doc_id, text and "\n".join(retained_lines), site, len(lines) - len(
            retained_lines
        )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("min_sites", "sketch_bits"), [(5, 10), (100, 7)])
def test_min_sites_threshold_is_exact_even_with_low_precision_sketch(
    spark, min_sites, sketch_bits
):
    generator = TextGenerator(min_sites)
    values = []
    for site in range(200):
        lines = [
            generator.choice(["{}", " {}\r"]).format(f"on {n} sites")
            for n in range(site + 1, 201)
        ]
        lines += [generator.prose(8), "", " ", f"menu of site {site}", "on 200 sites"]
        generator.shuffle(lines)
        values.append((site, "\n".join(lines), f"site{site}"))
    values += [(1000 + n, "menu of site 0\non 4 sites", "site0") for n in range(150)]
    values += [
        (2000 + n, text, None)
        for n, text in enumerate(
            [*EDGE_CASE_TEXTS, "on 4 sites\non 99 sites", "on 200 sites"]
        )
    ]
    values += [
        values[0],
        (None, "on 200 sites\nmine", "site1"),
        (None, "mine\non 200 sites", "site1"),
    ]

    input_df = documents(spark, values)
    cleaned_df = LineDedup(min_sites, sketch_bits=sketch_bits).remove_boilerplate(
        input_df
    )
    assert cleaned_df.columns == [*input_df.columns, "n_removed_lines"]
    actual = rows(cleaned_df, "doc_id", "text", "source", "n_removed_lines", "lines")
    assert actual == [
        (*row, "lines") for row in sort_rows(reference_line_dedup(values, min_sites))
    ]


def test_keep_first_retains_duplicate_lines_in_document_with_lowest_id(spark):
    duplicates_df = documents(
        spark, [(doc_id, "title\nbody", f"site{doc_id}") for doc_id in (4, 2, 3, None)]
    )
    cleaned_df = LineDedup(min_sites=3, keep_first=True).remove_boilerplate(
        duplicates_df
    )
    assert rows(cleaned_df, "doc_id", "text") == [
        (2, "title\nbody"),
        (3, ""),
        (4, ""),
        (None, ""),
    ]
