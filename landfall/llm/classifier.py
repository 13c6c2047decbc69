"""A quality classifier: kernel ridge regression on text statistics, calibrated into probabilities.

Random Fourier features approximate the Gaussian kernel with a fixed-dimension inner product, so fitting reduces
to one linear system whose terms are summed per partition. All labelled rows are used. Isotonic regression on the
exact leave-one-out scores of the same rows then maps scores to probabilities.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    floor,
    lit,
    pmod,
    stddev_pop,
    xxhash64,
)

from landfall.llm.arrays import to_list_column
from landfall.llm.runtime import (
    VECTOR_SCHEMA,
    filter_texts,
    map_texts,
    stored,
    sum_vectors,
    prepare_arrow_schema,
    select_texts,
    to_vector_chunks,
)
from landfall.llm.statistics import compute_batch_statistics

# Model inputs other than document length, as (numerator, denominator) pairs: proportions and mean word/line lengths.
_SHARES = (
    ("n_symbols", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_stops", "word_chars"),
    ("n_exclamations", "word_chars"),
    ("n_dup_lines", "n_lines"),
    ("n_repeat_words", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_doubled_words", "n_words"),
    ("n_short_words", "n_words"),
)
_SIZES = (("word_chars", "n_words"), ("n_words", "n_lines"))
_N_INPUTS = 1 + len(_SHARES) + len(_SIZES)
_LEAST_SPREAD = 0.05
_BINS_PER_UNIT = 200
_LABEL_BUCKETS = 1 << 20
_LEAST_GOOD_SCORE = 0.5


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features that approximate a Gaussian kernel, plus a constant bias feature."""

    projection: np.ndarray
    phase: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample features for the kernel ``exp(-sum(((x - y) / bandwidths) ** 2) / 2)``."""
        rng = np.random.default_rng(seed)
        projection = (
            rng.standard_normal((len(bandwidths), n_features)) / bandwidths[:, None]
        )
        return cls(projection, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, inputs: pa.Array) -> np.ndarray:
        matrix = inputs.flatten().to_numpy().reshape(-1, len(self.projection))
        cosines = np.cos(matrix @ self.projection + self.phase) * np.sqrt(
            2 / len(self.phase)
        )
        return np.column_stack([cosines, np.ones(len(matrix))])


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier: ridge weights and the calibration curve that maps raw scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5) for each row.

        The score depends only on the text; null text is scored as empty text.
        """
        return self._scored(_extract_inputs(documents))

    def filter(self, documents: DataFrame) -> DataFrame:
        """Drop rows predicted to be low quality from a batch or streaming DataFrame, without a shuffle."""
        return filter_texts(
            documents,
            lambda texts: self._scores(_compute_text_inputs(texts))
            >= _LEAST_GOOD_SCORE,
        )

    def _scores(self, inputs: pa.Array) -> np.ndarray:
        return np.interp(
            self.features(inputs) @ self.weights, self.knots, self.probabilities
        ).clip(0, 1)

    def _scored(self, inputs: DataFrame) -> DataFrame:
        def score_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.drop_columns("inputs").append_column(
                    "score", pa.array(self._scores(batch["inputs"]))
                )

        scored = inputs.mapInArrow(score_partition, "doc_id long, score double")
        return scored.withColumn(
            "predicted", (col("score") >= _LEAST_GOOD_SCORE).cast("int")
        )


@dataclass(frozen=True)
class QualityClassifier:
    """Estimator that fits a :class:`QualityModel`. ``bandwidth`` is in standard deviations of each input.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). Other values, null ids and labels with no matching document
    are ignored, and multiple labels for one document are averaged. With no labels, every score is 0.5.
    """

    n_features: int = 384
    bandwidth: float = 5.0
    ridge: float = 0.05
    seed: int = 0

    def fit(self, documents: DataFrame, labels: DataFrame) -> QualityModel:
        """Fit a model on the labelled ``documents`` that can be applied to any other documents."""
        return self._fit(
            _extract_inputs(_prefilter_labelled(documents, labels)), labels
        )

    def classify(self, documents: DataFrame, labels: DataFrame) -> DataFrame:
        """Fit a model and return :meth:`QualityModel.score` for the same ``documents``, reading their texts once."""
        inputs = stored(_extract_inputs(documents))
        return self._fit(inputs, labels)._scored(inputs)

    def filter(self, documents: DataFrame, labels: DataFrame) -> DataFrame:
        """Fit a model and drop the rows of ``documents`` predicted to be low quality."""
        return self.fit(documents, labels).filter(documents)

    def _fit(self, inputs: DataFrame, labels: DataFrame) -> QualityModel:
        quality = col("quality").cast("double")
        targets = (
            labels.filter(quality.isin(0, 1))
            .groupBy("doc_id")
            .agg(avg(quality).alias("target"))
        )
        examples = stored(inputs.join(targets, "doc_id").select("inputs", "target"))
        stddevs = examples.agg(
            *(stddev_pop(col("inputs")[i]) for i in range(_N_INPUTS))
        ).first()
        bandwidths = self.bandwidth * np.array(
            [max(stddev or 0, _LEAST_SPREAD) for stddev in stddevs]
        )
        features = FourierFeatures.draw(bandwidths, self.n_features, self.seed)

        gram, moments = _build_normal_equations(examples, features)
        inverse = np.linalg.inv(gram + self.ridge * np.eye(len(gram)))
        weights = inverse @ moments
        return QualityModel(
            features,
            weights,
            *fit_isotonic_curve(
                _bin_leave_one_out_scores(examples, features, weights, inverse)
            )
        )


def fit_isotonic_curve(
    bins: Iterable[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm on ascending bins of ``(score sum, target sum, row count)``.

    Returns the mean score and mean target of each pool, or a constant 0.5 curve if there are no bins.
    """
    pools = []
    for totals in bins:
        pool = np.array(totals, float)
        while pools and pools[-1][1] / pools[-1][2] > pool[1] / pool[2]:
            pool += pools.pop()
        pools.append(pool)
    score_sums, target_sums, n_rows = np.transpose(pools or [(0.0, 0.5, 1)])
    return score_sums / n_rows, target_sums / n_rows


def _prefilter_labelled(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return a superset of the labelled documents without shuffling any text.

    Only the hash buckets that contain a label are broadcast, so the fixed bucket count bounds the broadcast size.
    """
    bucket = pmod(xxhash64(col("doc_id").cast("long")), lit(_LABEL_BUCKETS)).alias(
        "bucket"
    )
    return documents.select("doc_id", "text", bucket).join(
        broadcast(labels.select(bucket).distinct()), "bucket"
    )


def _extract_inputs(documents: DataFrame) -> DataFrame:
    schema = "doc_id long, inputs array<double>"
    return map_texts(
        select_texts(documents),
        lambda batch: {"inputs": _compute_text_inputs(batch["text"])},
        schema,
    )


def _compute_text_inputs(texts: pa.Array) -> pa.Array:
    counts = compute_batch_statistics(texts)

    def ratio(numerator: str, denominator: str) -> np.ndarray:
        return counts[numerator] / np.maximum(counts[denominator], 1)

    proportions = (np.sqrt(ratio(*pair)) for pair in _SHARES)
    sizes = (np.log1p(ratio(*pair)) for pair in _SIZES)
    matrix = np.column_stack([np.log1p(counts["n_words"]), *proportions, *sizes])
    return to_list_column(matrix.ravel(), np.full(len(texts), _N_INPUTS))


def _build_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    dim = len(features.phase) + 1
    arrow_schema = prepare_arrow_schema(examples.sparkSession, VECTOR_SCHEMA)

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((dim, dim + 1))
        for batch in batches:
            design = features(batch["inputs"])
            sums += design.T @ np.column_stack([design, batch["target"].to_numpy()])
        yield pa.record_batch(to_vector_chunks(sums.ravel()), arrow_schema)

    sums = sum_vectors(
        examples.mapInArrow(sum_partition, VECTOR_SCHEMA), dim * (dim + 1)
    ).reshape(dim, -1)
    return sums[:, :-1], sums[:, -1]


def _bin_leave_one_out_scores(
    examples: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> list:
    """Compute each example's leave-one-out score and aggregate the scores into at most 601 narrow bins."""

    def score_leave_one_out(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            design = features(batch["inputs"])
            targets = batch["target"].to_numpy()
            leverage = np.einsum("ij,ij->i", design @ inverse, design)
            scores = (design @ weights - leverage * targets) / (1 - leverage)
            yield pa.record_batch({"score": scores.clip(-1, 2), "target": targets})

    scored = examples.mapInArrow(score_leave_one_out, "score double, target double")
    bins = scored.groupBy(floor(col("score") * _BINS_PER_UNIT)).agg(
        F.sum("score"), F.sum("target"), count("*")
    )
    return [totals[1:] for totals in sorted(bins.collect())]
