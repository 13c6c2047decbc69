"""Top-N and latest-row selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_first


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    sort_order: Sequence[Column],
    n: int = 1,
) -> DataFrame:
    """Return the first ``n`` rows of each group in ``sort_order``.

    Spark applies this limit in each task before the shuffle, so even a heavily skewed group shuffles
    only ``n`` rows per task. Filters on the keys and column pruning are pushed down to the scan.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_order))
    return df.withColumn("_place", row_number).filter(col("_place") <= n).drop("_place")


def latest_by(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` per group; nulls rank highest and null keys group together."""
    return top_n_per_group(df, keys, [desc_nulls_first(column) for column in order_by])
