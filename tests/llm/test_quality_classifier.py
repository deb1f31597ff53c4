"""Tests for the quality classifier: discriminant scores and held-out accuracy."""

import numpy as np
import pytest

from lotwatch.llm.quality_classifier import (
    FEATURES,
    drop_low_quality,
    fit_discriminant,
    fit_quality_model,
    score_quality,
)
from lotwatch.llm.queries import quality_scores, read_table, training_labels
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_passes_columns_through,
    collect_by_id,
    make_documents,
    make_numbered_documents,
)

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def model(spark, sample):
    return fit_quality_model(
        read_table(spark, sample, "documents"), training_labels(spark, sample)
    )


def test_scores_match_closed_form_posterior(spark):
    rng = np.random.default_rng(1)
    n_features = len(FEATURES)
    classes = [
        rng.normal(0, 1.3, (60, n_features)),
        rng.normal(0.3, 1, (140, n_features)),
    ]
    points = np.concatenate(classes)
    features_df = spark.createDataFrame(
        enumerate(points.tolist()), "doc_id long, features array<double>"
    )
    labels = [(index, int(index >= 60)) for index in range(200)] + [
        (0, None),
        (1, 7),
        (None, 1),
    ]
    fitted_model = fit_discriminant(
        features_df, spark.createDataFrame(labels, LABELS_SCHEMA), 0.3, 0.2
    )

    covariances = [np.cov(class_points.T, bias=True) for class_points in classes]
    pooled_cov = 0.3 * covariances[0] + 0.7 * covariances[1]
    densities = []
    for class_points, covariance in zip(classes, covariances, strict=True):
        shrunk_cov = 0.8 * (0.7 * covariance + 0.3 * pooled_cov) + np.diag(
            0.2 * np.diag(pooled_cov) + 1e-4
        )
        centred = points - class_points.mean(axis=0)
        squared_distance = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(shrunk_cov), centred
        )
        densities.append(
            len(class_points)
            * np.exp(-squared_distance / 2)
            / np.sqrt(np.linalg.det(shrunk_cov))
        )
    scores = collect_by_id(
        score_quality(features_df, fitted_model, features=features_df.features)
    )
    assert [scores[i].score for i in range(200)] == pytest.approx(
        densities[1] / sum(densities)
    )
    assert all(row.predicted == (row.score >= 0.7) for row in scores.values())


def test_held_out_accuracy(spark, sample, model):
    scores = collect_by_id(quality_scores(spark, sample))
    labels = [
        r
        for r in read_table(spark, sample, "labels").collect()
        if scores[r.doc_id].held_out
    ]
    for quality in (0, 1):
        predictions = [
            scores[row.doc_id].predicted for row in labels if row.quality == quality
        ]
        assert len(predictions) > 10 and predictions.count(quality) >= 0.9 * len(
            predictions
        )
    expected = collect_by_id(
        score_quality(read_table(spark, sample, "documents"), model)
    )
    assert all(
        row.score == pytest.approx(expected[doc_id].score)
        for doc_id, row in scores.items()
    )


def test_scores_edge_case_rows(spark, sample, model):
    high_quality_texts = (
        drop_low_quality(read_table(spark, sample, "documents"), model)
        .select("text")
        .distinct()
    )
    long_text = "\n".join(sorted(row.text for row in high_quality_texts.collect())[::3])
    docs = make_documents(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (50, "one"), (50, "one")],
    )
    scored_docs = score_quality(docs, model)
    scores = collect_by_id(scored_docs)
    assert scored_docs.count() == docs.count() and all(
        0 <= row.score <= 1 for row in scores.values()
    )
    assert scores[0].score == scores[1].score and scores[50].score == pytest.approx(
        scores[3].score
    )
    assert scores[None].predicted == 1


@pytest.mark.parametrize(
    ("labels", "kept"),
    [([], {0, 1}), ([(0, 1)], {0, 1}), ([(1, 0)], set()), ([(0, 1), (1, 0)], {0})],
)
def test_fits_with_few_or_no_labels(cluster_like, labels, kept):
    docs = make_numbered_documents(
        cluster_like, ["Plain words in a sentence.", "$$$ ### $$$"]
    )
    fitted_model = fit_quality_model(
        docs, cluster_like.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert collect_by_id(drop_low_quality(docs, fitted_model)).keys() == kept


def test_empty_input_and_column_passthrough(spark, model):
    assert score_quality(make_numbered_documents(spark, []), model).collect() == []
    docs = make_numbered_documents(spark, EDGE_CASE_TEXTS)
    assert_passes_columns_through(lambda df: score_quality(df, model), docs, ("score",))
