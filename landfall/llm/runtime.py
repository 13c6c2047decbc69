"""Spark helpers for the operators: input selection, size-bounded batching, materialization and vector sums."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall.llm.arrays import to_list_column, lengths_to_offsets, run_start_mask
from landfall.sources.executors import ship_package
from landfall.sources.storage import materialize

type Columns = Mapping[str, np.ndarray | pa.Array | pa.ChunkedArray | list]

BATCH_BYTES = 1 << 20
VECTOR_SCHEMA = "chunk int, cells array<double>"

_CELLS_PER_CHUNK = 32
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` as UTF-8 bytes (empty if null) and ``extra_cols``."""
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        _text_bytes().alias("text"),
        *extra_cols,
    )


def _text_bytes() -> Column:
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def row_key() -> Column:
    """Return the join key that links a result to its document, even if ids are null or duplicated."""
    return xxhash64("doc_id", "text").alias("row_key")


def join_results(
    documents: DataFrame, results: DataFrame, how: str, drop_repeats: bool = False
) -> DataFrame:
    """Join documents with their ``results``, nesting each in a ``row`` struct to avoid column name collisions.

    Results grow with the corpus, so they are never broadcast. With ``drop_repeats``, rows are deduplicated
    deterministically on id and text, and each task deduplicates its own rows before the shuffle.
    """
    keyed = documents.select(struct("*").alias("row"), row_key())
    if drop_repeats:
        dedup_window = Window.partitionBy("row_key").orderBy(
            xxhash64(col("row").cast("string"))
        )
        keyed = (
            keyed.withColumn("place", row_number().over(dedup_window))
            .where("place = 1")
            .drop("place")
        )
    return keyed.join(results.hint("merge"), "row_key", how)


def count_rows_and_bytes(texts: DataFrame) -> tuple[int, int]:
    """Return the row count and the total text size in bytes."""
    n_rows, n_bytes = texts.agg(count("*"), F.sum(octet_length("text"))).first()
    return n_rows, n_bytes or 0


def map_texts(
    texts: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of at most ``batch_bytes`` of text plus one document.

    Columns in ``schema`` that ``func`` doesn't return are passed through from the input.
    """
    arrow_schema = prepare_arrow_schema(texts.sparkSession, schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in _batch_bounds(batch["text"], batch_bytes):
                sub_batch = batch[start:end]
                yield pa.record_batch(
                    {
                        **dict(zip(sub_batch.column_names, sub_batch.columns)),
                        **func(sub_batch),
                    },
                    arrow_schema,
                )

    return texts.mapInArrow(process_batches, schema)


def filter_texts(
    documents: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Filter ``documents`` by applying ``predicate`` to their binary text, batched as in :func:`map_texts`.

    Nothing is shuffled, and only the text column is sent to Python.
    """
    ship_package(documents.sparkSession)

    @arrow_udf("boolean")
    def passes_filter(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    predicate(texts[start:end])
                    for start, end in _batch_bounds(texts, BATCH_BYTES)
                ]
            )
        )

    return documents.where(passes_filter(_text_bytes()))


def _batch_bounds(texts: pa.Array, batch_bytes: int) -> Iterator[tuple[int, int]]:
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    return pairwise(
        [*np.flatnonzero(run_start_mask(byte_offsets // batch_bytes)), len(texts)]
    )


def prepare_arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    """Convert a task's output schema from DDL to Arrow. Also ships this package to the executors, once."""
    ship_package(spark)
    return to_arrow_schema(StructType.fromDDL(schema))


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when each query finishes instead of waiting for garbage collection."""
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) != "true"
    if was_disabled:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table in the shared checkpoint directory.

    Besides surviving executor loss, a materialized table has a known size and feeds a join directly from a
    shuffle, which adaptive query execution needs in order to split skewed partitions.
    """
    with _eager_shuffle_cleanup(df.sparkSession):
        return materialize(df)


def to_vector_chunks(vector: np.ndarray) -> Columns:
    """Split one task's vector into ``VECTOR_SCHEMA`` chunks for :func:`sum_vectors`."""
    padded = np.pad(vector.astype(np.float64), (0, -len(vector) % _CELLS_PER_CHUNK))
    n_chunks = len(padded) // _CELLS_PER_CHUNK
    return {
        "chunk": np.arange(n_chunks),
        "cells": to_list_column(padded, np.full(n_chunks, _CELLS_PER_CHUNK)),
    }


def sum_vectors(chunks: DataFrame, size: int) -> np.ndarray:
    """Sum vectors of length ``size`` on the cluster, collecting only the total regardless of the task count."""
    sum_exprs = ", ".join(f"sum(cells[{i}])" for i in range(_CELLS_PER_CHUNK))
    with _eager_shuffle_cleanup(chunks.sparkSession):
        chunk_sums = sorted(
            chunks.groupBy("chunk").agg(expr(f"array({sum_exprs})")).collect()
        )
    return (
        np.concatenate([values for _, values in chunk_sums])[:size]
        if chunk_sums
        else np.zeros(size)
    )
