"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least

from landfall.llm.runtime import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of edges ``(a, b)`` with its ``label``, the minimum node in its component.

    The minimum nodes themselves are omitted. Each iteration relabels every node with its smallest neighbour, if
    that is smaller, and drops the resulting self-loops. Node ids should be hashes: in random order, even a long
    chain shrinks by a constant factor per iteration. Minima are aggregated map-side before the shuffle and all
    joins are between materialized tables, so nodes of any degree are supported.
    """
    edges = stored(_canonicalize_edges(edges))
    labels = (
        edges.select(explode(array("a", "b")).alias("node"))
        .distinct()
        .withColumn("label", col("node"))
    )
    while not edges.isEmpty():
        min_neighbours = stored(
            edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("label"))
        )
        edges = stored(
            _canonicalize_edges(
                relabel(relabel(edges, "a", min_neighbours), "b", min_neighbours)
            )
        )
        labels = relabel(labels, "label", min_neighbours)
    return stored(labels.filter(col("node") != col("label")))


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    lookup = labels.select(col("node").alias(column), col("label").alias("_label"))
    return (
        df.join(lookup, column, "left")
        .withColumn(column, coalesce("_label", column))
        .select(df.columns)
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        greatest("a", "b").alias("a"), least("a", "b").alias("b")
    ).distinct()
