"""Corpus size statistics and duplicate salting, computed before partitioning.

Rows are partitioned by content hash so that a retried task receives the same rows. Rows with identical id
and text, such as duplicates with a null id, would therefore all go to one partition. If the duplicates of
any row are large enough to cause skew, duplicates are numbered and that number is used to salt the hash.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    sqrt,
)

from landfall.llm.runtime import row_key, stored

# Salting threshold for the total size of one row's duplicates, counting text bytes plus per-row overhead.
REPEAT_BYTES = 1 << 20
_ROW_BYTES = 32
_TASK_BYTES = 128 << 20


@dataclass(frozen=True)
class Census:
    """All corpus rows with a ``copy_no`` salt column (null where not needed), plus total row and byte counts."""

    texts: DataFrame
    n_rows: int
    n_bytes: int

    @classmethod
    def of(cls, texts: DataFrame) -> "Census":
        """Compute statistics for rows of ``doc_id`` and binary ``text`` in one pass, shuffling only hashes and sizes."""
        counts_df = texts.groupBy(row_key(), octet_length("text").alias("size")).count()
        count, size = col("count"), col("size")
        totals_df = counts_df.agg(
            F.sum(count), F.sum(count * size), F.max((count - 1) * (size + _ROW_BYTES))
        )
        n_rows, n_bytes, max_duplicate_bytes = (
            total or 0 for total in totals_df.first()
        )
        if max_duplicate_bytes <= REPEAT_BYTES:
            return cls(
                texts.withColumn("copy_no", lit(None).cast("long")), n_rows, n_bytes
            )
        n_partitions = max(
            texts.sparkSession.sparkContext.defaultParallelism, n_bytes // _TASK_BYTES
        )
        return cls(_number_duplicates(texts, n_partitions), n_rows, n_bytes)


def _number_duplicates(texts: DataFrame, n_partitions: int) -> DataFrame:
    """Number duplicate rows without shuffling them all to one partition: aggregate to counts, then explode.

    Duplicates are regenerated in batches of about sqrt(count) rows, so no single task generates them all.
    """
    counts_df = stored(
        texts.groupBy(*texts.columns).agg(F.count("*").alias("n_copies"))
    )
    max_copy_no = col("n_copies") - 1
    batch_size = ceil(sqrt("n_copies"))
    batches_df = counts_df.filter(max_copy_no > 0).withColumn(
        "first", explode(sequence(lit(0), max_copy_no, batch_size))
    )
    copy_no = explode(
        sequence("first", least(col("first") + batch_size - 1, max_copy_no))
    )
    duplicates_df = batches_df.repartition(
        n_partitions, "doc_id", "text", "first"
    ).select(*texts.columns, copy_no.alias("copy_no"))
    return (
        counts_df.filter(max_copy_no == 0)
        .drop("n_copies")
        .unionByName(duplicates_df, allowMissingColumns=True)
    )
