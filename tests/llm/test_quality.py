from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from farehouse.llm import quality
from farehouse.llm.queries import quality_scores, read_table
from tests.builders import make_df
from tests.comparing import rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    broadcasts,
    make_documents_df,
    sort_rows,
    generate_prose,
)

LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int"}
HIGH_QUALITY_DOCS = [(100 + i, generate_prose(i, 40 + i)) for i in range(100)]
LOW_QUALITY_DOCS = [(200 + i, "BUY NOW!!! $$$ " * (5 + i)) for i in range(100)]
TRAINING_LABELS = [(doc_id, 1) for doc_id, _ in HIGH_QUALITY_DOCS[::2]] + [
    (doc_id, 0) for doc_id, _ in LOW_QUALITY_DOCS[::2]
]


@pytest.fixture(scope="module")
def statistics(spark):
    return quality.document_statistics(
        make_documents_df(spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS + EDGE_CASE_ROWS)
    )


@pytest.fixture(scope="module")
def model(spark, statistics):
    invalid_labels = [(None, 1), (101, None), (103, 7), (999, 0)]
    return quality.fit_quality_model(
        statistics,
        make_df(
            spark, TRAINING_LABELS + TRAINING_LABELS[:5] + invalid_labels, LABELS_SCHEMA
        ),
    )


def test_predicts_held_out_labels_without_leakage(spark, data_root, tmp_path):
    corpus_dir = str(data_root / "sf0.1")
    scores_df = quality_scores(spark, corpus_dir)
    evaluation_df = scores_df.join(read_table(spark, corpus_dir, "labels"), "doc_id")
    ((accuracy, positive_rate, mean_score),) = rows(
        evaluation_df.filter("held_out"),
        "avg(int(predicted = quality))",
        "avg(quality)",
        "avg(score)",
    )
    assert 1 - accuracy <= (1 - positive_rate) / 2 and mean_score == pytest.approx(
        positive_rate, abs=0.03
    )

    read_table(spark, corpus_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_labels_df = evaluation_df.selectExpr(
        "doc_id", "if(held_out, 1 - quality, quality) AS quality"
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    scores_before, scores_after = (
        dict(rows(df, "doc_id", "score"))
        for df in (scores_df, quality_scores(spark, str(tmp_path)))
    )
    assert scores_after == pytest.approx(scores_before, abs=1e-6)


def test_aggregated_normal_equations_give_ridge_solution(statistics, model):
    statistics_by_id = dict(rows(statistics, "doc_id", "statistics"))
    features = model.features(
        pa.array([statistics_by_id[doc_id] for doc_id, _ in TRAINING_LABELS])
    )
    residuals = (
        np.array([label for _, label in TRAINING_LABELS])
        - 0.5
        - features @ model.weights
    )
    assert features.T @ residuals == pytest.approx(0.05 * model.weights, abs=1e-8)


@pytest.mark.parametrize("broadcast", [True, False])
def test_prefiltering_to_labelled_rows_gives_same_model(spark, model, broadcast):
    labels_df = make_df(spark, TRAINING_LABELS, LABELS_SCHEMA)
    with broadcasts(spark, broadcast):
        statistics_df = quality.document_statistics(
            make_documents_df(spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS), labels_df
        )
        assert statistics_df.count() == (100 if broadcast else 200)
        assert quality.fit_quality_model(
            statistics_df, labels_df
        ).weights == pytest.approx(model.weights, abs=1e-8)


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 3))
    frequencies = rng.normal(size=(3, 20_000))
    phases = rng.uniform(0, 2 * np.pi, 20_000)
    features = quality.FourierFeatures(np.zeros(3), frequencies, phases)(
        pa.array(points.tolist())
    )
    assert features @ features.T == pytest.approx(
        np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2), abs=0.03
    )


def test_isotonic_regression_matches_min_max_formula():
    labels = np.random.default_rng(0).random(60) < np.linspace(0, 1, 60)
    curve = quality.fit_isotonic_regression(
        (score, float(label), 1) for score, label in enumerate(labels)
    )
    expected = [
        max(
            min(labels[low : high + 1].mean() for high in range(i, 60))
            for low in range(i + 1)
        )
        for i in range(60)
    ]
    assert np.interp(range(60), *curve) == pytest.approx(expected)


def test_drops_low_quality_docs_and_scores_edge_case_rows_independently(
    spark, statistics, model
):
    scores = rows(quality.score_quality(statistics, model))
    retained_rows = rows(
        quality.drop_low_quality(
            make_documents_df(
                spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS + EDGE_CASE_ROWS
            ),
            model,
        )
    )
    assert len(scores) == 200 + len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score, _ in scores
    )
    assert [doc_id for doc_id, _ in retained_rows] == [
        doc_id for doc_id, _, predicted in scores if predicted
    ]
    assert [
        row for row in retained_rows if row[0] not in range(1, 6) and row[1]
    ] == sort_rows(HIGH_QUALITY_DOCS + EDGE_CASE_ROWS[5:10])


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(100, 1)], 1), ([(100, 0), (200, 0)], 0)]
)
def test_score_is_constant_with_fewer_than_two_classes(
    spark, statistics, labels, score
):
    model = quality.fit_quality_model(statistics, make_df(spark, labels, LABELS_SCHEMA))
    assert set(
        rows(
            quality.score_quality(statistics, model, threshold=score),
            "score",
            "predicted",
        )
    ) == {(score, 1)}
