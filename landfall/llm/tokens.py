"""Tokenize and chunk documents, then partition the chunks into pools that are packed independently."""

import math
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from landfall.llm.arrays import (
    to_binary_column,
    flatten_binary,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from landfall.llm.census import Census
from landfall.llm.encoder import shared_encoder
from landfall.llm.runtime import Columns, map_texts, prepare_arrow_schema, select_texts
from landfall.sources.storage import Folder

_ENCODE_BYTES = 4 << 20


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@dataclass(frozen=True)
class Pool:
    """Chunks to pack together, longest first: their metadata and a flat token id array indexed by ``offsets``."""

    number: int
    pieces: pa.Table
    ids: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The token count of each chunk."""
        return np.diff(self.offsets)

    def arranged(self, sequences: list[list[int]]) -> "Pool":
        """Return a copy of the pool with its chunks reordered to match ``sequences``."""
        order = np.fromiter(chain.from_iterable(sequences), np.int64)
        ids = to_binary_column(self.ids, self.offsets).take(order)
        return Pool(
            self.number, self.pieces.take(order), *flatten_binary(ids, self.ids.dtype)
        )


@dataclass(frozen=True)
class Tokenization:
    """Tokenizes documents into chunks of at most ``sequence_length`` tokens.

    Each document's token ids are followed by ``end_id``; null text yields only ``end_id``. A document is split
    only if it exceeds the sequence length, into full-length chunks and a remainder. ``tokenizer_file`` is read
    once and broadcast to the executors.
    """

    tokenizer_file: str = field(default_factory=default_tokenizer_file)
    sequence_length: int = 1024
    end_id: int = 0
    pool_pieces: int = 16384

    def __post_init__(self):
        if self.sequence_length < 1 or self.pool_pieces < 1 or self.end_id < 0:
            raise ValueError(
                "Sequences and pools need a positive size, and ids can't be negative"
            )

    def map_pools(
        self, documents: DataFrame, func: Callable[[Pool], Columns], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each pool in a separate task and return the resulting rows.

        Chunks are hash-partitioned into enough pools to keep each at about ``pool_pieces`` chunks, even at one
        token per byte. Pools don't depend on input order or partitioning, so task retries pack identically.
        Very large documents, skewed sources and heavily duplicated rows are spread across all pools.
        """
        spark = documents.sparkSession
        folder, name = os.path.split(self.tokenizer_file)
        folder_uri = folder if "://" in folder else f"file://{os.path.abspath(folder)}"
        tokenizer_json = spark.sparkContext.broadcast(
            Folder(spark, folder_uri).read_text(name)
        )
        id_dtype = (
            "<u2"
            if max(shared_encoder(tokenizer_json.value).largest_id, self.end_id)
            < 1 << 16
            else "<u4"
        )
        corpus = Census.of(select_texts(documents))
        n_pools = max(
            1,
            math.ceil(
                (corpus.n_rows + corpus.n_bytes / self.sequence_length)
                / self.pool_pieces
            ),
        )
        arrow_schema = prepare_arrow_schema(spark, schema)

        def tokenize_and_chunk(batch: pa.RecordBatch) -> Columns:
            ids, offsets = shared_encoder(tokenizer_json.value).encode(batch["text"])
            return self._pieces(batch, ids.astype(id_dtype), offsets)

        def process_pool(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by(
                [
                    ("length", "descending"),
                    *((key, "ascending") for key in ("doc_id", "start", "ids")),
                ]
            )
            pool = Pool(
                rows["pool"][0].as_py(),
                rows.drop_columns("ids"),
                *flatten_binary(rows["ids"], id_dtype),
            )
            return pa.table(func(pool), arrow_schema)

        chunk_schema = "doc_id long, copy_no long, start long, length long, doc_tokens long, ids binary"
        chunks = map_texts(
            corpus.texts, tokenize_and_chunk, chunk_schema, _ENCODE_BYTES
        )
        pool_id = pmod(
            xxhash64("doc_id", "start", "ids", "copy_no"), lit(n_pools)
        ).cast("int")
        pooled = chunks.withColumn("pool", pool_id).drop("copy_no")
        return (
            pooled.repartitionById(n_pools, "pool")
            .groupBy("pool")
            .applyInArrow(process_pool, schema)
        )

    def _pieces(
        self, batch: pa.RecordBatch, ids: np.ndarray, offsets: np.ndarray
    ) -> Columns:
        doc_tokens = np.diff(offsets) + 1
        n_chunks = -(-doc_tokens // self.sequence_length)
        text_indices = lengths_to_segment_ids(n_chunks)
        starts = concat_ranges(0, n_chunks) * self.sequence_length
        lengths = np.minimum(doc_tokens[text_indices] - starts, self.sequence_length)
        return {
            **{name: batch[name].take(text_indices) for name in ("doc_id", "copy_no")},
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[text_indices],
            "ids": to_binary_column(
                np.insert(ids, offsets[1:], self.end_id), lengths_to_offsets(lengths)
            ),
        }
