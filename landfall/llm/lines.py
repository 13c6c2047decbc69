"""Removal of boilerplate: lines that occur on many different sites.

A line repeated within one site may be real content, so lines are classified by their distinct site count.
Each task builds HyperLogLog sketches of its lines' sites, and the sketches are merged in one aggregation, with
a fixed size regardless of line frequency. An exact count is computed only for lines whose estimate is too
close to the threshold to be reliable.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    col,
    collect_set,
    count,
    count_distinct,
    equal_null,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from landfall.llm.hosts import extract_host
from landfall.llm.runtime import join_results, row_key, stored
from landfall.operators.skew import lookup_join

# Trust an estimate only if it is this many standard errors, plus one site, away from the threshold.
SAFE_ERRORS = 6


@dataclass(frozen=True)
class LineDedup:
    """Removes lines that occur on at least ``min_sites`` distinct sites.

    Text is split on line feeds and lines are trimmed before comparison; blank lines are always kept.
    ``source`` names the column of URLs or site names. Rows without a site don't contribute to site counts but
    still have boilerplate removed. With ``keep_first``, a line is kept in the document with the smallest id,
    which preserves one copy of an article duplicated across many sites.
    """

    min_sites: int = 5
    keep_first: bool = False
    sketch_bits: int = 10
    source: str = "source"

    def __post_init__(self):
        if self.min_sites < 1:
            raise ValueError("Boilerplate needs at least one site")

    def remove_boilerplate(self, documents: DataFrame) -> DataFrame:
        """Remove boilerplate lines from ``text`` and add or replace the ``n_removed_lines`` column.

        All rows are preserved, including duplicates and rows with a null id. A null text stays null, and a text
        containing only boilerplate becomes empty.
        """
        lines = stored(self._lines(documents))
        boilerplate_lines = lookup_join(
            lines, self._boilerplate(lines), ["line"], ["row_key"]
        )
        if self.keep_first:
            boilerplate_lines = boilerplate_lines.filter(
                ~equal_null("doc_id", "first_id")
            )
        removals = stored(
            boilerplate_lines.groupBy("row_key").agg(
                collect_set("line_no").alias("removed")
            )
        )

        joined = join_results(documents, removals, "left")
        has_removals = col("removed").isNotNull()
        joined = joined.withColumn("lines", when(has_removals, split("row.text", "\n")))
        retained_idx = array_except(sequence(lit(0), size("lines") - 1), "removed")
        cleaned_text = array_join(
            transform(retained_idx, lambda line_no: col("lines")[line_no]), "\n"
        )
        row = col("row").withField(
            "text", when(has_removals, cleaned_text).otherwise(col("row.text"))
        )
        row = row.withField(
            "n_removed_lines",
            when(has_removals, size("removed")).otherwise(0).cast("long"),
        )
        return joined.select(row.alias("row")).select("row.*")

    def _lines(self, documents: DataFrame) -> DataFrame:
        keyed = documents.select("doc_id", "text", row_key(), extract_host(self.source))
        lines = keyed.select(
            "doc_id",
            "row_key",
            "host",
            posexplode(split("text", "\n")).alias("line_no", "line"),
        )
        trimmed = btrim("line", lit(" \t\v\f\r"))
        return lines.filter(trimmed != "").withColumn("line", xxhash64(trimmed))

    def _boilerplate(self, lines: DataFrame) -> DataFrame:
        margin = 1 + self.min_sites * SAFE_ERRORS * 1.04 / 2 ** (self.sketch_bits / 2)
        approx_counts = lines.groupBy("line").agg(
            hll_sketch_estimate(hll_sketch_agg("host", self.sketch_bits)).alias(
                "estimate"
            ),
            count("host").alias("n_occurrences"),
            F.min("doc_id").alias("first_id"),
        )
        is_candidate = (col("n_occurrences") >= self.min_sites) & (
            col("estimate") >= self.min_sites - margin
        )
        candidates = stored(approx_counts.filter(is_candidate))
        confident = col("estimate") >= self.min_sites + margin

        borderline_lines = lookup_join(
            lines, candidates.filter(~confident), ["line"], ["row_key"]
        )
        exact_counts = borderline_lines.groupBy("line", "first_id").agg(
            count_distinct("host").alias("n_sites")
        )
        verified = exact_counts.filter(col("n_sites") >= self.min_sites)
        return stored(
            candidates.filter(confident)
            .select("line", "first_id")
            .union(verified.select("line", "first_id"))
        )
