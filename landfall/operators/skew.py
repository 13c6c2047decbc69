"""Size estimation and skew-tolerant joins.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which isn't
the case right after an aggregation. Hot keys are therefore detected by sampling and salted explicitly.
Sampling affects only partitioning, never the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from landfall.functions.names import quoted
from landfall.sources.storage import materialize

# Hot keys are split into slices. Capping the slice count bounds the size of the broadcasts in this module.
MAX_SLICES = 8192
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 32
MAX_BROADCAST_BYTES = 64 << 20


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the stored size of the inputs of ``rows`` without running a job. Unknown sizes count as very large."""
    inputs = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(inputs.apply(index).stats().sizeInBytes()))
        for index in range(inputs.size())
    )


def is_small(rows: DataFrame) -> bool:
    """Whether all that ``rows`` reads is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_input_bytes(rows)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether ``rows`` fits in ``MAX_BROADCAST_BYTES`` uncompressed, which stored size doesn't indicate."""
    column_sizes = (
        zeroifnull(octet_length(col(quoted(name)).cast("string"))).cast("long")
        for name in rows.columns
    )
    (n_bytes,) = rows.agg(F.sum(sum(column_sizes, lit(8 * len(rows.columns))))).first()
    return (n_bytes or 0) <= MAX_BROADCAST_BYTES


def sample_for_slicing(rows: DataFrame) -> DataFrame:
    """Return a sample in which ``SAMPLES_PER_SLICE`` rows represent one slice (a fraction of a shuffle partition)."""
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = SAMPLES_PER_SLICE * min(
        SLICES_PER_PARTITION * n_partitions, MAX_SLICES
    )
    return rows.sample(fraction=min(1.0, sample_size / max(rows.count(), 1)), seed=0)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [equal_null(key, alias) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join possibly skewed ``facts`` to a ``lookup`` with few rows per key (inner, left, semi or anti).

    If ``facts`` is small, Spark picks the join strategy. Otherwise ``lookup`` is broadcast if its measured size
    allows. Failing that, hot keys are salted in proportion to their frequency. Fact rows are salted by the hash
    of ``spread_by``, so task retries are deterministic, and lookup rows are replicated once per salt.
    """
    keys = list(keys)
    if is_small(facts):
        return facts.join(lookup, keys, how)
    if is_small(lookup) and fits_broadcast(lookup):
        return facts.join(broadcast(lookup), keys, how)

    def prevent_broadcast(df: DataFrame) -> DataFrame:
        """Hint a sort-merge join, since Spark would broadcast a lookup that is small only when compressed."""
        return df.hint("merge") if is_small(lookup) else df

    salt_counts = _compute_hot_key_salts(facts.select(*keys))
    if salt_counts is None:
        return facts.join(prevent_broadcast(lookup), keys, how)

    n_salts = coalesce("_salts", lit(1))
    fact_salt = pmod(xxhash64(*spread_by), n_salts)
    lookup_salts = explode(sequence(lit(0), n_salts - 1))
    salted_facts = (
        null_safe_join(facts, salt_counts, keys, "left")
        .withColumn("_salt", fact_salt)
        .drop("_salts")
    )
    salted_lookup = (
        lookup.join(salt_counts, keys, "left")
        .withColumn("_salt", lookup_salts)
        .drop("_salts")
    )
    return salted_facts.join(
        prevent_broadcast(salted_lookup), [*keys, "_salt"], how
    ).drop("_salt")


def _compute_hot_key_salts(keys: DataFrame) -> DataFrame | None:
    n_salts = ceil(count("*") / SAMPLES_PER_SLICE).alias("_salts")
    salt_counts = sample_for_slicing(keys).groupBy(*keys.columns).agg(n_salts)
    # The limit only bounds the broadcast size; keys beyond it are still joined, without salting.
    hot_keys = materialize(salt_counts.filter(col("_salts") > 1).limit(MAX_SLICES))
    return None if hot_keys.isEmpty() else broadcast(hot_keys)


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to scratch storage unless it is small, so it is cheap to reread and its size is known."""
    return rows if is_small(rows) else materialize(rows)
