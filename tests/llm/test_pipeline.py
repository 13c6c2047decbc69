"""Test each pipeline stage on a synthetic corpus, and run all queries on empty tables."""

import inspect
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql.functions import length

import corpus_pipeline
from landfall.llm import queries
from landfall.sources.storage import store
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, documents
from tests.support import make_df, rows


def write_tables(folder, docs, labels, benchmark_items):
    spark = folder.spark
    store(
        make_df(spark, "doc_id bigint, quality int", *labels), folder / "labels.parquet"
    )
    store(
        make_df(spark, "item_id bigint, text string", *enumerate(benchmark_items)),
        folder / "benchmark.parquet",
    )
    docs_df = documents(spark, docs).withColumn("n_chars", length("text").cast("long"))
    return store(docs_df, folder / "documents.parquet")


def test_each_stage_drops_only_expected_documents(spark, folder):
    generator = TextGenerator(0)
    benchmark_item = generator.prose(30)
    footer = generator.prose(8)
    texts = {doc_id: f"{generator.prose(120)}\n{footer}" for doc_id in range(40)}
    texts |= {
        doc_id: generator.prose(120).replace(" ", "### ") for doc_id in range(40, 52)
    }
    texts |= {
        60: generator.edited(texts[1], 1),
        61: f"{generator.prose(50)} {benchmark_item} {generator.prose(50)}",
    }
    texts |= {doc_id: texts[2] for doc_id in range(70, 76)}
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(10, 50)]
    df = input_df = write_tables(
        folder,
        [(n, text, f"site{n % 9}") for n, text in texts.items()],
        labels,
        [benchmark_item],
    )

    remaining_ids = set(texts)
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(40, 52), range(70, 76), [60], [61]]
    ):
        df = store(stage(spark, df, folder.path), folder / name)
        remaining_ids -= set(dropped_ids)
        assert (df.dtypes, rows(df, "doc_id")) == (
            input_df.dtypes,
            [(doc_id,) for doc_id in sorted(remaining_ids)],
        )
    assert [
        doc_id for doc_id, text in rows(df, "doc_id", "text") if footer in text
    ] == [0]
    assert all(len(text) == n_chars for text, n_chars in rows(df, "text", "n_chars"))
    assert rows(corpus_pipeline.run(spark, folder.path)) == rows(
        corpus_pipeline.pack(spark, df, folder.path)
    )


def test_pipeline_handles_edge_case_rows(spark, folder):
    write_tables(
        folder,
        [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "one")],
        [(None, None)],
        [None],
    )
    lowercase_duplicate_id = 4
    expected = [
        (doc_id,)
        for doc_id in [*range(len(EDGE_CASE_TEXTS)), None]
        if doc_id != lowercase_duplicate_id
    ]
    assert (
        rows(corpus_pipeline.run(spark, folder.path).filter("start = 0"), "doc_id")
        == expected
    )


def test_empty_tables_give_empty_results(spark, folder):
    write_tables(folder, [], [], [])
    module_members = inspect.getmembers(
        queries, lambda member: getattr(member, "__module__", None) == queries.__name__
    )
    jobs = [
        corpus_pipeline.run,
        *(query for name, query in module_members if not name.startswith("_")),
    ]
    with ThreadPoolExecutor(4) as pool:
        assert (
            list(pool.map(lambda job: job(spark, folder.path).collect(), jobs))
            == [[]] * 11
        )
