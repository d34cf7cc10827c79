"""A quality classifier: kernel ridge regression on document statistics, calibrated to a probability.

Random Fourier features approximate a Gaussian kernel, which makes the model linear. Each partition computes partial
sums of the normal equations, Spark aggregates them, and the driver solves the resulting small system. Isotonic
regression then maps scores to probabilities. It is fitted on leave-one-out scores, so both steps can use every label
without biasing the calibration.

    statistics = document_statistics(docs)
    model = fit_quality_model(statistics, labels)
    scores = score_quality(statistics, model)

Null text is scored as an empty string. Each row's score depends only on its own text, even if its id is null or
duplicated. Other columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.batches import map_last_column, split_batch
from farehouse.llm.documents import text_or_empty
from farehouse.llm.spreading import MaterializedLookup
from farehouse.llm.stop_words import STOP_WORDS
from farehouse.sources.scratch import materialize, materialize_and_measure

DEFAULT_THRESHOLD = 0.3

_PUNCTUATION = ".,;:'\"()-"
_CHARACTER_SHARES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "punctuation": _PUNCTUATION,
    "exclamations": "!?",
    "symbols": set(string.punctuation) - set(_PUNCTUATION + "!?"),
}
STATISTICS = (
    "log_words",
    "log_word_length",
    "log_line_length",
    "repeated_words",
    "doubled_words",
    "commonest_word",
    "stop_words",
    "repeated_lines",
    *_CHARACTER_SHARES,
)
_BYTE_CLASSES = np.array(
    [
        [chr(byte) in chars for chars in _CHARACTER_SHARES.values()]
        for byte in range(256)
    ],
    float,
)
_STOP_WORDS = frozenset(word.encode() for word in STOP_WORDS)
# Lower bound on the standard deviation, so standardization does not amplify noise in near-constant statistics.
_MIN_STDDEV = 0.05
_CALIBRATION_STEPS = 2000


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features whose inner product approximates a Gaussian kernel on standardized statistics."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        points = statistics.flatten().to_numpy().reshape(-1, len(self.centre))
        return np.cos(
            (points - self.centre) @ self.frequencies + self.phases
        ) * math.sqrt(2 / len(self.phases))


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression `weights` and an isotonic calibration curve that maps raw `scores` to `probabilities`."""

    features: FourierFeatures
    weights: np.ndarray
    scores: np.ndarray
    probabilities: np.ndarray

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        return np.interp(
            self.features(statistics) @ self.weights, self.scores, self.probabilities
        ).clip(0, 1)


def document_statistics(
    docs: DataFrame,
    labels: DataFrame | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's `doc_id` and `statistics` (see `STATISTICS`), materialized so the text is read only once.

    Pass `labels` if the statistics are only needed for training. Unlabeled rows are then filtered out without a
    shuffle, provided the set of labeled ids is small enough to broadcast.
    """
    texts = docs.select(
        docs[id_col].alias("doc_id"),
        text_or_empty(docs, text_col).cast("binary").alias("text"),
    )
    if labels is not None:
        texts = MaterializedLookup(
            labels.select(labels[id_col].alias("doc_id"))
        ).prefilter(texts, "doc_id")
    return materialize(
        map_last_column(
            texts,
            lambda batch: [_compute_batch_statistics(batch)],
            "statistics array<double>",
        )
    )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    *,
    n_features: int = 256,
    bandwidth: float = 4.0,
    ridge: float = 0.05,
    seed: int = 0,
    id_col: str = "doc_id",
    label_col: str = "quality",
) -> QualityModel:
    """Fit the model on documents labeled 1 (good) or 0 (bad). `bandwidth` is in standard deviations.

    Labels with any other value, including null, or with a null or unknown id are ignored. Multiple labels for one id
    are averaged. With a single class, the model always predicts that class; with no labels, it always returns 0.5.
    """
    label = labels[label_col].cast("double")
    valid_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy(labels[id_col].alias("doc_id"))
        .agg(F.avg(label).alias("label"))
    )
    stat_cols = [F.col("statistics")[index] for index in range(len(STATISTICS))]
    examples, metrics = materialize_and_measure(
        statistics.join(materialize(valid_labels), "doc_id").select(
            "label", "statistics"
        ),
        prior=F.avg("label"),
    )
    means, stddevs = examples.agg(
        F.array(*(F.coalesce(F.avg(column), F.lit(0.0)) for column in stat_cols)),
        F.array(
            *(
                F.greatest(F.stddev_pop(column), F.lit(_MIN_STDDEV))
                for column in stat_cols
            )
        ),
    ).first()

    rng = np.random.default_rng(seed)
    frequencies = rng.normal(size=(len(STATISTICS), n_features)) / (
        bandwidth * np.array(stddevs)[:, None]
    )
    features = FourierFeatures(
        np.array(means), frequencies, rng.uniform(0, 2 * math.pi, n_features)
    )
    prior = metrics["prior"]
    if prior is None:
        return QualityModel(
            features, np.zeros(n_features), np.zeros(1), np.full(1, 0.5)
        )

    gram, moments = normal_equations(examples, features, prior)
    # Invert by eigendecomposition: OpenBLAS's threaded LU can deadlock in a process that has forked, as PySpark's does.
    gram_inverse = np.linalg.pinv(gram + ridge * np.eye(n_features), hermitian=True)
    weights = gram_inverse @ moments
    return QualityModel(
        features, weights, *_calibrate(examples, features, prior, weights, gram_inverse)
    )


def score_quality(
    statistics: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return each row's `doc_id`, `score` in [0, 1] and `predicted` label (1 if `score >= threshold`, else 0)."""
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return map_last_column(
        statistics, lambda batch: [model(batch)], "score double"
    ).select("*", predicted)


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = DEFAULT_THRESHOLD,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows that score at or above `threshold`, preserving all columns. Scores are computed during the scan."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model(_compute_batch_statistics(texts)))

    return docs.filter(score(text_or_empty(docs, text_col).cast("binary")) >= threshold)


def normal_equations(
    examples: DataFrame, features: FourierFeatures, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute `Z'Z` and `Z'(label - prior)` over all examples. Each partition emits at most one fixed-size matrix."""
    n_features = len(features.phases)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros((n_features, n_features + 1))
        for batch in batches:
            for chunk in split_batch(batch):
                feature_matrix = features(chunk["statistics"])
                partial_sum += feature_matrix.T @ np.column_stack(
                    [feature_matrix, chunk["label"].to_numpy() - prior]
                )
        if partial_sum.any():
            yield pa.record_batch(
                {"cell": np.arange(partial_sum.size), "value": partial_sum.ravel()}
            )

    cell_sums = (
        examples.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    augmented_matrix = (
        cell_sums.sort_by("cell")
        .column(1)
        .to_numpy()
        .reshape(n_features, n_features + 1)
    )
    return augmented_matrix[:, :-1], augmented_matrix[:, -1]


def fit_isotonic_regression(
    points: Iterable[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on (score, label sum, count) points and return the curve's breakpoints."""
    pools: list[tuple[float, float, float, float]] = []
    for score, label_sum, count in sorted(points):
        low = score
        while pools and pools[-1][2] * count >= label_sum * pools[-1][3]:
            low, _, pooled_label_sum, pooled_count = pools.pop()
            label_sum, count = label_sum + pooled_label_sum, count + pooled_count
        pools.append((low, score, label_sum, count))
    breakpoints = {
        score: label_sum / count
        for low, high, label_sum, count in pools
        for score in (low, high)
    }
    return np.array(list(breakpoints)), np.array(list(breakpoints.values()))


def _calibrate(
    examples: DataFrame,
    features: FourierFeatures,
    prior: float,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    def score_leave_one_out(batch: pa.Array) -> list[np.ndarray]:
        labels, statistics = batch.flatten()
        feature_matrix = features(statistics)
        leverage = ((feature_matrix @ gram_inverse) * feature_matrix).sum(axis=1)
        return [
            (feature_matrix @ weights - leverage * (labels.to_numpy() - prior))
            / (1 - leverage)
        ]

    scored_df = map_last_column(
        examples.select("label", F.struct("label", "statistics")),
        score_leave_one_out,
        "score double",
    )
    # tanh is monotonic and bounded, so it preserves score order and maps even extreme scores to one of 4,001 bins.
    score_bin = F.round(F.tanh("score") * _CALIBRATION_STEPS)
    bin_stats = scored_df.groupBy(score_bin).agg(
        F.avg("score"), F.sum("label"), F.count("*")
    )
    return fit_isotonic_regression(row[1:] for row in bin_stats.collect())


def _compute_batch_statistics(texts: pa.Array) -> pa.Array:
    return pa.array(
        [_compute_text_statistics(text.as_py()) for text in texts],
        pa.list_(pa.float64()),
    )


def _compute_text_statistics(text: bytes) -> list[float]:
    """Compute `STATISTICS` for one text, applying log1p to sizes and sqrt to ratios to stabilize their variance."""
    words = text.split()
    word_counts = Counter(words)
    lines = [line for line in text.splitlines() if line]
    n_bytes = len(text) or 1
    n_words = len(words) or 1
    n_lines = len(lines) or 1
    ratios = (
        (len(words) - len(word_counts)) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        (max(word_counts.values(), default=1) - 1) / n_words,
        sum(map(word_counts.get, _STOP_WORDS.intersection(word_counts))) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        *np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        @ _BYTE_CLASSES
        / n_bytes,
    )
    return [
        *map(math.log1p, (len(words), len(text) / n_words, len(words) / n_lines)),
        *map(math.sqrt, ratios),
    ]
