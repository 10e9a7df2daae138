import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from arpent.llm import queries
from arpent.llm.quality import (
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_regression,
    score_quality,
)
from arpent.llm.tables import read_table
from arpent.llm.text_statistics import (
    STATISTICS,
    compute_text_statistics,
    with_statistics,
)
from arpent.sources.tables import create_small_table
from tests.llm.support import documents, make_edge_case_documents
from tests.support import session_settings, values


def test_computes_statistics_for_short_text():
    empty_stats, text_stats = compute_text_statistics(
        pa.array(["", "go go go go\nNOW 1234"])
    )
    actual = dict(zip(STATISTICS, text_stats))
    assert not empty_stats.any()
    assert np.expm1([actual["n_words"], actual["words_per_line"]]) == pytest.approx(
        [6, 3]
    )
    ratios = [
        actual[name] ** 2
        for name in ("upper", "digit", "repeated_words", "repeated_triples")
    ]
    assert ratios == pytest.approx([3 / 20, 4 / 20, 3 / 6, 1 / 6])


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    features = FourierFeatures.draw(np.full(3, 2.0), 20_000, seed=1)(points)
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / (2 * 2.0**2))
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_isotonic_regression_matches_min_max_formula():
    targets, weights = np.random.default_rng(2).random((2, 15))
    intervals = [(a, b) for b in range(16) for a in range(b)]
    means = {
        (a, b): np.average(targets[a:b], weights=weights[a:b]) for a, b in intervals
    }
    expected = [
        max(min(means[a, b] for b in range(i + 1, 16)) for a in range(i + 1))
        for i in range(15)
    ]
    assert fit_isotonic_regression(targets, weights) == pytest.approx(expected)


def test_model_matches_closed_form_ridge_and_is_calibrated(spark):
    rng = np.random.default_rng(3)
    statistics = np.zeros((12_000, len(STATISTICS)), np.float32)
    statistics[:, :2] = rng.normal(size=(12_000, 2))
    true_probs = 0.05 + 0.9 * np.exp(-(statistics**2).sum(axis=1) / 2)
    labels = (rng.random(12_000) < true_probs).astype(int)
    rows = list(zip(statistics[:6000].tolist(), labels[:6000].tolist()))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        model = fit_quality_model(
            create_small_table(spark, rows, "statistics array<float>, label int")
        )

    features = model.features(statistics[:6000].astype(float))
    normal_matrix = features.T @ features + 0.1 * np.eye(features.shape[1])
    weights = np.linalg.solve(
        normal_matrix, features.T @ (labels[:6000] - labels[:6000].mean())
    )
    assert model.weights == pytest.approx(weights, abs=1e-6)
    assert (
        np.abs(model.probabilities(statistics[6000:]) - true_probs[6000:]).mean() < 0.04
    )


def test_held_out_recall_is_high_for_both_classes(spark, sample_dir):
    predictions = queries.document_quality(spark, sample_dir).where("held_out")
    result = predictions.join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    ).toPandas()
    recall = (
        (result["predicted"] == result["quality"]).groupby(result["quality"]).mean()
    )
    assert recall[0] > 0.85 and recall[1] > 0.98


@pytest.mark.parametrize(
    ("label", "scores"),
    [("NULL", {0.5}), ("0", {0}), ("1", {1}), ("int(doc_id > 3)", None)],
)
def test_handles_edge_cases(spark, label, scores):
    docs = with_statistics(make_edge_case_documents(spark))
    model = fit_quality_model(docs.withColumn("label", F.expr(label)))
    actual = values(score_quality(docs, model), "score", "predicted")
    assert len(actual) == 9
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5) for score, predicted in actual
    )
    assert scores in (None, {score for score, _ in actual})
    assert score_quality(with_statistics(documents(spark, [])), model).collect() == []
