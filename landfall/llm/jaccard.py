"""An exact Jaccard self-join on word shingles, filtered by prefixes under several global orders.

Two sets with a similarity of at least ``t`` share one of the first ``n - ceil(t * n) + 1`` shingles of each,
whichever order all shingles are put in. Candidates come from the prefixes of one order and must also share a
prefix shingle under every other order before their intersection is counted. All orders begin with the
shingles that only one document has, so most documents have nothing else in a prefix and are never compared.

A document's set holds the distinct shingles of its text with A-Z lower-cased. A text shorter than a shingle
has its whole word sequence as one. A null or blank text has none and links with nothing. Equal sets are one
*node*, so copies cost no pairs.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from landfall.llm.arrays import (
    Groups,
    distinct,
    to_list_column,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from landfall.llm.blocks import BLOCK_BYTES, Block, Blocks, Values
from landfall.llm.components import connected_components, relabel
from landfall.llm.runtime import Columns, join_results, row_key, stored, select_texts
from landfall.llm.words import Words

# Sort keys of shared shingles, from their hashes and frequency levels; ties go by hash. Texts that meet
# in a rare phrase but follow different templates pass the first order and fail the others.
ORDERS = {
    "rare_first": lambda hashes, levels: levels,
    "common_first": lambda hashes, levels: ~levels,
    "shuffled": lambda hashes, levels: mix64(hashes),
}
_INDEXED_ORDER, *_FILTER_ORDERS = ORDERS

_FREQUENCY = 0
_NODES_PER_TILE = 256


@dataclass(frozen=True)
class JaccardJoin:
    """Links between documents whose sets of ``shingle_words``-word shingles reach the ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.75
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    def components(self, documents: DataFrame) -> DataFrame:
        """Per row: ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size``.

        ``component_id`` is the smallest id reachable by links, the row's own included. A candidate pair is
        skipped only if its two sides are already connected, so the components are exact and a large group
        of near copies costs about one comparison per member. Rows with a repeated or null id take part like
        any other; a component without any id has a null ``component_id``.
        """
        return self._grouped(documents).select(
            "doc_id", "n_shingles", "component_id", "component_size"
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """``documents`` with one row left of each component: that with the smallest id, null ids last.

        Among rows with the same id a hash of their content decides, so every run keeps the same row.
        """
        leading = self._grouped(documents).filter(col("row_key") == col("leader_key"))
        leaders = stored(leading.groupBy("row_key").count())
        any_repeated = not leaders.filter(col("count") > 1).isEmpty()
        return join_results(
            documents, leaders, "left_semi", drop_repeats=any_repeated
        ).select("row.*")

    def links(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Every link between different sets, and the documents that have each set.

        The first result has ``left_id``, ``right_id`` and ``similarity``, a set going by its smallest id; its
        size is the number of links, so prefer :meth:`components` for corpora with huge groups of near
        copies. The second has ``doc_id`` and ``set_id`` for every row.
        """
        members, nodes = self._sets(documents)
        apart = _build_prefix_postings(nodes).withColumn("label", col("node"))
        found = self._verified(self._unconnected_pairs(apart), nodes)
        names = stored(
            members.dropna(subset="node")
            .groupBy("node")
            .agg(F.min("doc_id").alias("set_id"))
        )
        named = found.join(names.toDF("a", "a_id"), "a").join(
            names.toDF("b", "b_id"), "b"
        )
        ids = sort_array(array("a_id", "b_id"))
        pairs = named.select(
            ids[0].alias("left_id"), ids[1].alias("right_id"), "similarity"
        )
        set_id = coalesce("set_id", "doc_id").alias("set_id")
        return pairs, members.join(names, "node", "left").select("doc_id", set_id)

    def _grouped(self, documents: DataFrame) -> DataFrame:
        members, nodes = self._sets(documents)
        postings = _build_prefix_postings(nodes)
        stars = connected_components(
            self._verified(_pair_with_centres(postings), nodes)
        )
        labelled = stored(
            relabel(postings.withColumn("label", col("node")), "label", stars)
        )
        bridges = self._verified(self._unconnected_pairs(labelled), nodes)
        merged = connected_components(relabel(relabel(bridges, "a", stars), "b", stars))

        compared = stored(
            relabel(
                relabel(members.filter(col("node").isNotNull()), "node", stars),
                "node",
                merged,
            )
        )
        summaries = compared.groupBy("node").agg(
            F.min("doc_id").alias("component_id"),
            count("*").alias("component_size"),
            min_by("row_key", struct(isnull("doc_id"), "doc_id", "row_key")).alias(
                "leader_key"
            ),
        )
        on_its_own = {
            "component_id": col("doc_id"),
            "component_size": lit(1),
            "leader_key": col("row_key"),
        }
        alone = members.filter(col("node").isNull()).withColumns(on_its_own)
        return compared.join(stored(summaries), "node").unionByName(alone)

    def _sets(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Every row with its node, null if it can have no link, and every node with its shingles and prefixes."""
        blocks = Blocks.of(select_texts(documents, row_key()), self.block_bytes)
        questions = blocks.ask(self._count_shingles, {"key": "u4", "n_documents": "u4"})
        lists = ["shared", *ORDERS]
        schema = "doc_id long, row_key long, n_shingles long, node long, " + ", ".join(
            f"{name} array<long>" for name in lists
        )
        sets = stored(
            blocks.map(
                self._prefixes,
                schema,
                questions.answer(_frequency_levels, _FREQUENCY, "u1"),
            )
        )
        nodes = (
            sets.filter(col("node").isNotNull())
            .select("node", "n_shingles", *lists)
            .dropDuplicates(["node"])
        )
        return sets.drop(*lists), stored(nodes)

    def _shingles(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The block's distinct shingle hashes, and its distinct pairs of text number and shingle number."""
        words = Words(block.rows["text"], lower_ascii=True)
        starts = {
            width: words.offsets[:-1][words.counts == width]
            for width in range(1, self.shingle_words)
        }
        starts[self.shingle_words] = words.window_starts(self.shingle_words)
        shingles = Groups(
            np.concatenate(
                [words.window_hashes(at, width) for width, at in starts.items()]
            )
        )
        texts = words.text_numbers[np.concatenate(list(starts.values()))].astype(
            np.int64
        )
        pairs = distinct(texts << 32 | shingles.index)
        return shingles.keys, pairs >> 32, pairs & 0xFFFFFFFF

    def _count_shingles(self, block: Block) -> Values:
        hashes, _, shingles = self._shingles(block)
        return {"key": hashes, "n_documents": np.bincount(shingles)}

    def _prefixes(self, block: Block) -> Columns:
        hashes, texts, shingles = self._shingles(block)
        levels = block.answer(_FREQUENCY, "u1")
        is_shared = levels[shingles] > 0
        sizes = np.bincount(texts, minlength=len(block.rows))
        n_shared = np.bincount(texts[is_shared], minlength=len(block.rows))
        least_overlap = -(-sizes * self._ratio.numerator // self._ratio.denominator)
        can_link = (sizes > 0) & (n_shared >= least_overlap)
        nodes = np.diff(
            lengths_to_offsets(hashes[shingles].view(np.int64))[
                lengths_to_offsets(sizes)
            ]
        )

        relevant = is_shared & can_link[texts]
        texts = texts[relevant]
        shingles = shingles[relevant]
        n_shared = n_shared * can_link
        shared = hashes[shingles]
        prefix_lengths = (n_shared - least_overlap + 1) * can_link
        in_prefix = concat_ranges(lengths_to_offsets(n_shared)[:-1], prefix_lengths)
        columns = {
            "doc_id": block.rows["doc_id"],
            "row_key": block.rows["row_key"],
            "n_shingles": sizes,
            "node": np.ma.array(nodes, mask=~can_link),
            "shared": to_list_column(shared.view(np.int64), n_shared),
        }
        for name, sort_key in ORDERS.items():
            order = np.lexsort((sort_key(shared, levels[shingles]), texts))
            columns[name] = to_list_column(
                shared[order[in_prefix]].view(np.int64), prefix_lengths
            )
        return columns

    def _unconnected_pairs(self, postings: DataFrame) -> DataFrame:
        """All pairs with different labels that share a prefix shingle early enough to reach the threshold.

        Among a shingle's nodes, those of its most frequent label never meet each other. The larger sides of
        the pairs are cut into tiles, so that the pairs of a frequent shingle spread over many tasks.
        """
        per_label = postings.groupBy("shingle", "label").count()
        buckets = per_label.groupBy("shingle").agg(
            max_by("label", "count").alias("main_label"),
            F.max("count").alias("n_main"),
            (F.sum("count") - F.max("count")).alias("n_other"),
        )
        contested = postings.join(stored(buckets.filter("n_other > 0")), "shingle")
        contested = stored(
            contested.withColumn("in_main", col("label") == col("main_label"))
        )
        n_tiles = ceil(
            when(col("in_main"), col("n_main")).otherwise(col("n_other"))
            / _NODES_PER_TILE
        )

        larger = contested.withColumn("tile", pmod("node", n_tiles))
        smaller = (
            contested.filter(self._reaches(col("n_left"), 2 * col("n_shingles")))
            .withColumn(
                "in_main", explode(array_distinct(array(lit(False), ~col("in_main"))))
            )
            .withColumn("tile", explode(sequence(lit(0), n_tiles - 1)))
        )
        met = smaller.alias("a").join(larger.alias("b"), ["shingle", "in_main", "tile"])
        return (
            met.filter(
                "a.label != b.label AND (a.n_shingles, a.node) < (b.n_shingles, b.node)"
            )
            .filter(
                self._reaches(
                    least("a.n_left", "b.n_left"),
                    col("a.n_shingles") + col("b.n_shingles"),
                )
            )
            .select(col("a.node").alias("a"), col("b.node").alias("b"))
            .distinct()
        )

    def _verified(self, pairs: DataFrame, nodes: DataFrame) -> DataFrame:
        """The ``pairs`` that pass the filter of every further order and then the exact count."""
        sets = nodes.select("node", struct("n_shingles", "shared", *_FILTER_ORDERS))
        candidates = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
        passes_all = reduce(
            and_,
            (arrays_overlap(f"x.{order}", f"y.{order}") for order in _FILTER_ORDERS),
        )
        # As a branch the count comes after the filters; plain conditions may be evaluated in any order.
        overlap = when(
            passes_all, size(array_intersect("x.shared", "y.shared")).cast("long")
        )
        total = col("x.n_shingles") + col("y.n_shingles")
        similarity = (overlap / (total - overlap)).alias("similarity")
        return candidates.filter(self._reaches(overlap, total)).select(
            "a", "b", similarity
        )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _reaches(self, overlap: Column, total_size: Column) -> Column:
        """Whether two sets of ``total_size`` together reach the threshold with ``overlap``, in whole numbers."""
        return (
            overlap * (self._ratio.denominator + self._ratio.numerator)
            >= total_size * self._ratio.numerator
        )


def _frequency_levels(shingles: Groups, values: Values) -> np.ndarray:
    """Four levels for each doubling of the number of documents; 0 for a shingle of one document."""
    n_documents = shingles.reduce(np.add, values["n_documents"])
    return np.ceil(4 * np.log2(n_documents, dtype=np.float32))[shingles.index]


def _build_prefix_postings(nodes: DataFrame) -> DataFrame:
    """Each node's shared prefix shingles, with ``n_left``: the number of its shingles from that one on."""
    prefix = posexplode(_INDEXED_ORDER).alias("place", "shingle")
    exploded = nodes.withColumn("n_shared", size("shared")).select(
        "node", "n_shingles", "n_shared", prefix
    )
    n_left = (col("n_shared") - col("place")).cast("long").alias("n_left")
    return exploded.select("shingle", "node", "n_shingles", n_left)


def _pair_with_centres(postings: DataFrame) -> DataFrame:
    """Each node with the centre of each of its prefix shingles: the node with the least rarer content."""
    centrality = struct(col("n_left") / col("n_shingles"), "node")
    buckets = postings.groupBy("shingle").agg(
        max_by("node", centrality).alias("b"), count("*").alias("n_nodes")
    )
    centres = stored(buckets.filter("n_nodes > 1").select("shingle", "b"))
    return (
        postings.join(centres, "shingle")
        .select(col("node").alias("a"), "b")
        .filter("a != b")
        .distinct()
    )
