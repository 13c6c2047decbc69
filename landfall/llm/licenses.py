"""License notice detection using MinHash LSH for retrieval and shingle containment for verification.

Templates are split into *probes* of four shingles, and texts into windows of eight with 50% overlap, so a
quoted probe always falls entirely within some window. A window retrieves the probes with which it shares an
LSH band. Each probe uses the longest, most selective bands that still meet the required recall. Containment
of the template's shingles around each candidate position is then computed exactly.

Only built-in Spark functions are used, and no text is shuffled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_min,
    array_position,
    broadcast,
    ceil,
    col,
    concat,
    count,
    desc,
    element_at,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from landfall.llm.license_templates import TEMPLATES
from landfall.llm.runtime import row_key

SHINGLE_WORDS = 3
PROBE_SHINGLES = 4
WINDOW_SHINGLES = 2 * PROBE_SHINGLES
# Limits the broadcast size: at most 12,500 probes, each with one key per band.
MAX_TEMPLATE_CHARS = 100_000


@dataclass(frozen=True)
class LicenseScan:
    """Finds text spans that contain at least ``min_containment`` of a template's shingles.

    ``templates`` are pairs of a license name and a text of at least three words. Words are lower-cased runs of
    letters and digits, so punctuation, comment markers and line breaks are ignored.
    """

    templates: Sequence[tuple[str, str]] = TEMPLATES
    min_containment: float = 0.75
    bands: int = 96
    max_miss_probability: float = 1e-4

    def __post_init__(self):
        if not 0 < sum(len(text) for _, text in self.templates) <= MAX_TEMPLATE_CHARS:
            raise ValueError(
                f"Give templates of at most {MAX_TEMPLATE_CHARS} characters in all; scan again for more"
            )
        if not 0 < self.min_containment <= 1 or not 0 < self.max_miss_probability < 1:
            raise ValueError(
                "The containment and the probability of a miss must lie between 0 and 1"
            )
        if not all(self._band_rows_by_size):
            raise ValueError(f"{self.bands} bands miss a probe more often than allowed")

    def miss_probability(self, probe_size: int, rows_per_band: int) -> float:
        """Return the probability that no band collides when a window contains ``min_containment`` of the probe."""
        overlap = math.ceil(self.min_containment * probe_size)
        similarity = overlap / (WINDOW_SHINGLES + probe_size - overlap)
        return (1 - similarity**rows_per_band) ** self.bands

    def band_rows(self, probe_size: int) -> int:
        """Return the maximum number of MinHash values per band that satisfies ``max_miss_probability``."""
        rows_per_band = 0
        while (
            self.miss_probability(probe_size, rows_per_band + 1)
            <= self.max_miss_probability
        ):
            rows_per_band += 1
        return rows_per_band

    def find(self, documents: DataFrame) -> DataFrame:
        """Return one row per license notice found in ``documents``.

        The columns are ``doc_id``, ``license``, ``containment``, ``first_word`` (zero-based) and ``n_words``.
        Overlapping matches are resolved by highest containment, then most matched shingles, then template order.
        Documents without a notice, including null and empty ones, produce no rows. Null ids are preserved, and
        rows with the same id and text are reported once.
        """
        templates = self._templates(documents.sparkSession)
        shingle_lists = [row.shingles for row in templates.select("shingles").collect()]
        if not all(shingle_lists):
            raise ValueError(f"Every template needs {SHINGLE_WORDS} words")

        windows = _build_candidate_windows(
            _with_shingles(documents.select("doc_id", row_key(), "text")), shingle_lists
        )
        band_keys = [
            self._band_keys(lit(rows_per_band))
            for rows_per_band in sorted(set(self._band_rows_by_size))
        ]
        window_bands = self._signed(windows).withColumn(
            "band", explode(concat(*band_keys))
        )
        start = (col("window_at") - col("probe_at")).alias("start")
        collisions = window_bands.join(broadcast(self._probe_bands(templates)), "band")
        candidates = collisions.select(
            "doc_id", "row_key", "template", start, "nearby"
        ).distinct()
        return _resolve_overlapping_matches(
            self._verified(candidates.join(broadcast(templates), "template"))
        )

    @property
    def _band_rows_by_size(self) -> list[int]:
        return [self.band_rows(size) for size in range(1, PROBE_SHINGLES + 1)]

    def _templates(self, spark: SparkSession) -> DataFrame:
        names, texts = (lit(list(column)) for column in zip(*self.templates))
        templates = spark.range(1, numPartitions=1).select(
            posexplode(texts).alias("template", "text")
        )
        return _with_shingles(templates.withColumn("license", names[col("template")]))

    def _probe_bands(self, templates: DataFrame) -> DataFrame:
        starts = sequence(lit(0), F.size("shingles") - 1, lit(PROBE_SHINGLES))
        probe = array_distinct(F.slice("shingles", col("probe_at") + 1, PROBE_SHINGLES))
        probes = templates.withColumn("probe_at", explode(starts)).withColumn(
            "shingles", probe
        )
        n_rows = element_at(lit(self._band_rows_by_size), F.size("shingles"))
        return self._signed(probes).select(
            "template", "probe_at", explode(self._band_keys(n_rows)).alias("band")
        )

    def _signed(self, shingle_sets: DataFrame) -> DataFrame:
        def min_hash(seed: Column) -> Column:
            return array_min(
                transform("shingles", lambda shingle: xxhash64(shingle, seed))
            )

        seeds = sequence(lit(1), lit(self.bands * max(self._band_rows_by_size)))
        return shingle_sets.withColumn("signature", transform(seeds, min_hash))

    def _band_keys(self, rows_per_band: Column) -> Column:
        band_starts = sequence(
            lit(1), F.size("signature"), lit(max(self._band_rows_by_size))
        )
        return transform(
            band_starts,
            lambda start: xxhash64(F.slice("signature", start, rows_per_band)),
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        padding = floor(F.size("shingles") / 4) + PROBE_SHINGLES
        start = col("start") - padding
        end = col("start") + F.size("shingles") + padding
        matched = F.filter(
            "nearby",
            lambda hit: hit["place"].between(start, end)
            & array_contains("shingles", hit["shingle"]),
        )
        n_found = F.size(array_distinct("matched.shingle"))
        score_cols = {
            "n_found": n_found,
            "containment": n_found / F.size(array_distinct("shingles")),
        }
        scored = candidates.withColumn("matched", matched).withColumns(score_cols)
        verified = _with_match_positions(
            scored.filter(col("containment") >= self.min_containment)
        )
        return verified.select(
            "doc_id", "row_key", "template", "license", *score_cols, "places"
        ).distinct()


def _with_match_positions(matches: DataFrame) -> DataFrame:
    """Add ``places``, the positions of the template's shingles in the text.

    If a shingle also occurs in a neighbouring notice, use the occurrence closest to its expected position.
    """
    offsets = transform(
        "matched",
        lambda hit: hit["place"] - array_position("shingles", hit["shingle"]) + 1,
    )

    def find_closest_position(shingle: Column, index: Column) -> Column:
        def distance_key(hit: Column) -> Column:
            return struct(
                F.abs(hit["place"] - col("shift") - index), hit["place"].alias("place")
            )

        hits = F.filter("matched", lambda hit: hit["shingle"] == shingle)
        return array_min(transform(hits, distance_key))["place"]

    # Use explode so the median is computed once; Spark would inline a plain column for every shingle.
    median_offset = explode(
        F.slice(sort_array(offsets), ceil(F.size("matched") / 2).cast("int"), 1)
    )
    positions = array_distinct(
        array_compact(transform("shingles", find_closest_position))
    )
    return matches.withColumn("shift", median_offset).withColumn("places", positions)


def _with_shingles(df: DataFrame) -> DataFrame:
    """Replace ``text`` with an ordered array of its shingle hashes."""
    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0)
    hashes = transform(
        sequence(lit(0), F.size("words") - SHINGLE_WORDS),
        lambda start: xxhash64(
            *(col("words")[start + offset] for offset in range(SHINGLE_WORDS))
        ),
    )
    shingles = when(F.size("words") >= SHINGLE_WORDS, hashes).otherwise(array())
    return (
        df.withColumn("words", words)
        .withColumn("shingles", shingles)
        .drop("text", "words")
    )


def _build_candidate_windows(
    texts: DataFrame, template_shingles: Sequence[Sequence[int]]
) -> DataFrame:
    """Return each window's ``shingles`` and the ``nearby`` template shingles needed for verification.

    A window with no template shingles cannot share a MinHash value with a probe, so it is pruned before its
    signature is computed.
    """
    shingle_literals = ", ".join(
        f"{shingle}L" for shingle in sorted(set().union(*template_shingles))
    )
    hits = expr(
        f"transform(shingles, (shingle, place) -> IF(shingle IN ({shingle_literals}), (place, shingle), NULL))"
    )
    radius = max(map(len, template_shingles)) * 5 // 4 + WINDOW_SHINGLES

    def get_window_starts(hit: Column) -> Column:
        start = hit["place"] - hit["place"] % PROBE_SHINGLES
        return array(greatest(start - PROBE_SHINGLES, lit(0)), start)

    def build_window(start: Column) -> Column:
        nearby = array_compact(
            F.slice("hits", greatest(start - radius, lit(0)) + 1, 2 * radius)
        )
        shingles = F.slice("shingles", start + 1, WINDOW_SHINGLES)
        return struct(
            start.alias("window_at"), shingles.alias("shingles"), nearby.alias("nearby")
        )

    starts = array_distinct(
        flatten(transform(array_compact("hits"), get_window_starts))
    )
    texts_with_hits = texts.withColumn(
        "hits", hits.cast("array<struct<place: int, shingle: long>>")
    )
    return texts_with_hits.select(
        "doc_id", "row_key", inline(transform(starts, build_window))
    )


def _resolve_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Keep the matches that rank first at more than half of their shingle positions."""
    keyed = matches.withColumns(
        {"match": xxhash64("template", "places"), "n_places": F.size("places")}
    )
    exploded = keyed.withColumn("place", explode("places")).drop("places")
    rank_window = Window.partitionBy("doc_id", "row_key", "place").orderBy(
        desc("containment"), desc("n_found"), "template", "n_places", "match"
    )
    top_ranked = exploded.withColumn("rank", row_number().over(rank_window)).filter(
        "rank = 1"
    )
    notices = top_ranked.groupBy(
        "doc_id", "row_key", "match", "license", "containment", "n_places"
    ).agg(
        count("*").alias("n_won"),
        F.min("place").alias("first_word"),
        (F.max("place") - F.min("place") + SHINGLE_WORDS).alias("n_words"),
    )
    return notices.filter("2 * n_won > n_places").select(
        "doc_id", "license", "containment", "first_word", "n_words"
    )
