"""A calibrated quality classifier: kernel ridge regression on document statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. Each partition
computes a fixed-size partial sum of the normal equations, so training can use all labelled rows.
Isotonic regression then calibrates ridge scores into probabilities. It is fitted on leave-one-out
scores, which have a closed form for ridge regression, so no held-out calibration set is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.llm.frames import sum_over_partitions
from arpent.llm.text_statistics import STATISTICS
from arpent.scratch import materialize

# Histogram bin edges for calibrating ridge scores; the outer bins are open-ended.
_BIN_EDGES = np.linspace(-0.25, 1.25, 601)
# Standard deviation floor, so a near-constant statistic in the training set can't dominate distances.
_MIN_SPREAD = 0.05


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, n_features: int, seed: int
    ) -> FourierFeatures:
        """Sample a feature map for a kernel with one bandwidth per statistic."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(bandwidths), n_features)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights with ``base_rate`` as the intercept, and the knots of the calibration curve."""

    features: FourierFeatures
    weights: np.ndarray
    base_rate: float
    knot_scores: np.ndarray
    knot_probabilities: np.ndarray

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row of statistics."""
        scores = self.base_rate + self.features(statistics) @ self.weights
        return np.interp(scores, self.knot_scores, self.knot_probabilities)


def fit_quality_model(
    labelled_df: DataFrame,
    n_features: int = 384,
    l2_penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit on ``statistics`` (see :mod:`arpent.llm.text_statistics`) and a 0/1 ``label``.

    Rows with a null or any other label are ignored, and duplicate rows are not removed. With only
    one class, the model always predicts that class; with no labels, it returns probability 0.5.
    """
    valid_df = labelled_df.filter(F.col("label").isin(0, 1))
    train_df = materialize(
        valid_df.select("statistics", F.col("label").cast("double")).hint("rebalance")
    )
    stddevs = F.array(
        *(F.stddev_pop(F.col("statistics")[i]) for i in range(len(STATISTICS)))
    )
    base_rate, stddevs = train_df.agg(F.avg("label"), stddevs).first()
    bandwidths = np.sqrt(len(STATISTICS)) * np.array(
        [max(s or 0, _MIN_SPREAD) for s in stddevs]
    )
    feature_map = FourierFeatures.draw(bandwidths, n_features, seed)
    if base_rate is None:
        return QualityModel(
            feature_map, np.zeros(n_features), 0.5, np.array([0.5]), np.array([0.5])
        )

    def iter_training_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            yield feature_map(_as_matrix(batch["statistics"])), batch[
                "label"
            ].to_numpy()

    def accumulate_normal_equations(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros((n_features + 1, n_features))
        for features, labels in iter_training_batches(batches):
            sums += np.column_stack([features, labels - base_rate]).T @ features
        return sums.ravel()

    sums = sum_over_partitions(
        train_df, accumulate_normal_equations, (n_features + 1) * n_features
    )
    sums = sums.reshape(n_features + 1, n_features)
    gram_inverse = np.linalg.inv(sums[:-1] + l2_penalty * np.eye(n_features))
    weights = gram_inverse @ sums[-1]

    def build_leave_one_out_histogram(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        bins = np.zeros((3, len(_BIN_EDGES) + 1))
        for features, labels in iter_training_batches(batches):
            leverage = np.einsum("ij,ij->i", features @ gram_inverse, features)
            scores = labels - (labels - base_rate - features @ weights) / (1 - leverage)
            bin_indices = np.searchsorted(_BIN_EDGES, scores)
            bins += [
                np.bincount(bin_indices, values, bins.shape[1])
                for values in (None, scores, labels)
            ]
        return bins.ravel()

    bins = sum_over_partitions(
        train_df, build_leave_one_out_histogram, 3 * (len(_BIN_EDGES) + 1)
    ).reshape(3, -1)
    counts, score_sums, positives = bins[:, bins[0] > 0]
    knot_probabilities = fit_isotonic_regression(positives / counts, counts)
    return QualityModel(
        feature_map, weights, base_rate, score_sums / counts, knot_probabilities
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, which is 1 if ``score >= 0.5``.

    Only ``statistics`` is read. Every row is scored, including those with null or empty text.
    """

    @F.arrow_udf("double")
    def predict_probability(statistics: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_as_matrix(statistics)).round(9))

    score = predict_probability("statistics")
    return docs.withColumns({"score": score, "predicted": (score >= 0.5).cast("int")})


def fit_isotonic_regression(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the closest non-decreasing fit to ``values``, using pool adjacent violators (PAVA)."""
    pools: list[tuple[float, float, int]] = []
    for value, weight in zip(values, weights):
        total, length = value * weight, 1
        while pools and pools[-1][0] / pools[-1][1] >= total / weight:
            total, weight, length = np.add((total, weight, length), pools.pop())
        pools.append((total, weight, int(length)))
    return np.repeat(
        [total / weight for total, weight, _ in pools], [pool[2] for pool in pools]
    )


def _as_matrix(statistics: pa.Array) -> np.ndarray:
    return (
        statistics.flatten().to_numpy().reshape(-1, len(STATISTICS)).astype(np.float64)
    )
