"""Compute corpus-wide aggregates for words or shingles without shuffling one row for each.

Documents are hash-partitioned into blocks of a few megabytes. Each block deduplicates its hashes and sends
*requests* (:meth:`Blocks.ask`): one packed row per hash range, routed to the shard that owns the range.
Each shard aggregates the requests from all blocks and returns *responses* (:meth:`Questions.answer`) in
request order, so responses need no keys. This is equivalent to a group-by and a join back, at a few bytes
per hash. It also avoids skew: a shard receives a hash at most once per block regardless of its frequency,
and duplicates of a text are spread across all blocks.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from landfall.llm.arrays import Groups, to_binary_column, flatten_binary, run_start_mask
from landfall.llm.census import Census
from landfall.llm.runtime import Columns, stored, prepare_arrow_schema

BLOCK_BYTES = 6 << 20
_MIN_BLOCK_BYTES = 1 << 19

type Values = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Block:
    """One block's documents, in no guaranteed order, and the responses to its earlier requests."""

    rows: pa.Table
    answers: pa.Table | None = None

    def answer(self, topic: int, dtype: str) -> np.ndarray:
        """Return the response value for each hash that the block requested under ``topic``."""
        responses = self.answers.filter(pc.equal(self.answers["topic"], topic)).sort_by(
            "shard"
        )
        return flatten_binary(responses["answer"], dtype)[0]


@dataclass(frozen=True)
class Questions:
    """Requests packed into rows of ``shard``, ``block`` and one binary column per entry in ``fields``."""

    rows: DataFrame
    fields: Mapping[str, str]

    def stored(self) -> "Questions":
        """Materialize the requests to avoid recomputing them."""
        return Questions(stored(self.rows), self.fields)

    def summarize(
        self, func: Callable[[Groups, Values], Columns], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each shard's requests, grouped by hash, and return the resulting rows."""
        return self._per_shard(
            lambda groups, values, _rows, _offsets: func(groups, values), schema
        )

    def answer(
        self, func: Callable[[Groups, Values], np.ndarray], topic: int, dtype: str
    ) -> DataFrame:
        """Compute one response value per requested hash with ``func``, keyed by the requesting block."""

        def build_responses(
            groups: Groups, values: Values, rows: pa.Table, offsets: np.ndarray
        ) -> Columns:
            responses = to_binary_column(func(groups, values).astype(dtype), offsets)
            topics = np.full(len(rows), topic)
            return {
                "block": rows["block"],
                "shard": rows["shard"],
                "topic": topics,
                "answer": responses,
            }

        return self._per_shard(
            build_responses, "block int, shard int, topic int, answer binary"
        )

    def _per_shard(self, func: Callable[..., Columns], schema: str) -> DataFrame:
        fields = self.fields
        arrow_schema = prepare_arrow_schema(self.rows.sparkSession, schema)

        def process_shard(rows: pa.Table) -> pa.Table:
            keys, offsets = flatten_binary(rows["key"], fields["key"])
            values = {
                name: flatten_binary(rows[name], dtype)[0]
                for name, dtype in fields.items()
                if name != "key"
            }
            return pa.table(func(Groups(keys), values, rows, offsets), arrow_schema)

        return self.rows.groupBy("shard").applyInArrow(process_shard, schema)


class Blocks:
    """The ``texts`` of a :class:`Census`, hash-partitioned by content into ``count`` blocks."""

    def __init__(self, texts: DataFrame, count: int):
        self.texts, self.count = texts, count
        block_id = pmod(xxhash64("doc_id", "text", "copy_no"), lit(count)).cast("int")
        self._rows = texts.withColumn("block", block_id).drop("copy_no")

    @classmethod
    def of(cls, texts: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Blocks":
        """Partition ``texts`` into blocks averaging ``block_bytes``, or smaller if cores would otherwise be idle.

        A task needs about 30 times ``block_bytes`` of memory. Larger blocks pack more hashes into each
        shuffled row, so for a large corpus use the largest block size that fits in executor memory.
        """
        corpus_stats = Census.of(texts)
        n_cores = texts.sparkSession.sparkContext.defaultParallelism
        min_blocks = min(4 * n_cores, corpus_stats.n_bytes // _MIN_BLOCK_BYTES)
        return cls(
            corpus_stats.texts,
            max(1, min_blocks, math.ceil(corpus_stats.n_bytes / block_bytes)),
        )

    def map(
        self,
        func: Callable[[Block], Columns],
        schema: str,
        responses_df: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each block, cogrouped with ``responses_df`` if given, and return the resulting rows."""
        arrow_schema = prepare_arrow_schema(self._rows.sparkSession, schema)
        blocks = self._rows.groupBy("block")
        if responses_df is None:
            return blocks.applyInArrow(
                lambda rows: pa.table(func(Block(rows)), arrow_schema), schema
            )
        cogrouped = blocks.cogroup(responses_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda rows, responses: pa.table(
                func(Block(rows, responses)), arrow_schema
            ),
            schema,
        )

    def ask(
        self,
        func: Callable[[Block], Values],
        fields: Mapping[str, str],
        responses_df: DataFrame | None = None,
    ) -> Questions:
        """Build each block's requests and assign them to shards by hash range.

        ``func`` must return ascending 64-bit hashes in ``key`` and one value per hash in every other field.
        ``fields`` gives the dtypes to serialize. With a ``u4`` key, about one hash in 4,000 collides with
        another in its shard, which is acceptable when a later step performs an exact check.
        """
        n_shards = self.count

        def build_requests(block: Block) -> Columns:
            values = func(block)
            shard_ids = (values["key"] >> 32) * np.uint64(n_shards) >> 32
            starts = np.flatnonzero(run_start_mask(shard_ids))
            offsets = np.append(starts, len(shard_ids))
            packed_columns = {
                name: to_binary_column(values[name].astype(dtype), offsets)
                for name, dtype in fields.items()
            }
            return {
                "shard": shard_ids[starts],
                "block": pa.repeat(block.rows["block"][0], len(starts)),
                **packed_columns,
            }

        schema = ", ".join(
            ["shard int", "block int", *(f"{name} binary" for name in fields)]
        )
        return Questions(self.map(build_requests, schema, responses_df), fields)
