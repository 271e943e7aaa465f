"""Test ordinal regression against numerical gradients and held-out labels."""

import numpy as np
import pytest

from streamwatch.llm.ordinal import SparseRows, fit_ordinal, loss_gradients
from streamwatch.llm.quality_classifier import grade_documents, train_quality_classifier
from streamwatch.llm.queries import CLEAN, JUNK, TOXIC, labels_to_grades, read_corpus
from tests.llm.corpus import collect_by_id, make_documents_df, make_random_text

RATINGS_SCHEMA = "doc_id long, grade int"


def test_loss_gradients_match_finite_differences():
    ranks = np.array([0, 1, 2, 3, 1])
    params = np.array([0.3, -1, 2, 0.5, 0, -1, 0.2, 1.5])

    def loss(values):
        thresholds = np.concatenate([[-np.inf], values[5:], [np.inf]])
        cdf = [
            1 / (1 + np.exp(values[:5] - thresholds[ranks + offset]))
            for offset in (0, 1)
        ]
        return -np.log(cdf[1] - cdf[0]).sum()

    expected = [
        (loss(params + delta) - loss(params - delta)) / 2e-6
        for delta in np.eye(8) * 1e-6
    ]
    assert np.concatenate(
        loss_gradients(params[:5], params[5:], ranks)
    ) == pytest.approx(expected)


def test_fit_recovers_known_model_parameters():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    weights = [1.5, -1, 0]
    thresholds = [-2, 0, 1]
    ratings = 10 * np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=20_000)
    )
    rows = SparseRows(
        np.tile(np.arange(3), 20_000), features.ravel(), np.arange(20_001) * 3
    )
    model = fit_ordinal(rows, ratings, n_slots=3)
    assert model.grades.tolist() == [0, 10, 20, 30]
    assert model.weights == pytest.approx(weights, abs=0.1)
    assert model.thresholds == pytest.approx(thresholds, abs=0.1)


def test_held_out_predictions_increase_with_true_grade(spark, data_root):
    docs = read_corpus(spark, str(data_root / "sf0.1"))
    ratings = labels_to_grades(read_corpus(spark, str(data_root / "sf0.1"), "labels"))
    predictions = grade_documents(
        docs, train_quality_classifier(docs, ratings.where("doc_id % 4 > 0")), CLEAN
    )
    held_out = predictions.join(ratings.where("doc_id % 4 = 0"), "doc_id").toPandas()
    means = held_out.groupby("grade")[["expected_grade", "kept"]].mean()
    assert means.expected_grade.is_monotonic_increasing
    assert means.kept[JUNK] < 0.03
    assert means.kept[TOXIC] < 0.2
    assert means.kept[CLEAN] > 0.98


def test_supports_nonconsecutive_grades_and_assigns_lowest_to_null_text(spark):
    keywords = {1: "dreadful", 3: "middling", 5: "splendid"}
    labels = [(doc_id, 1 + 2 * (doc_id % 3)) for doc_id in range(150)]
    rows = [
        (doc_id, f"{make_random_text(doc_id, 20)} {keywords[grade]}")
        for doc_id, grade in labels
    ]
    ratings = spark.createDataFrame(
        [*labels, (0, 5), (1, None), (None, 9)], RATINGS_SCHEMA
    )
    model = train_quality_classifier(make_documents_df(spark, rows), ratings)
    unseen_texts = [
        f"{make_random_text(-1, 20)} {keyword}" for keyword in keywords.values()
    ] + [None]
    predictions = collect_by_id(
        grade_documents(make_documents_df(spark, unseen_texts), model, min_grade=2)
    )
    assert [predictions[n].expected_grade for n in range(4)] == pytest.approx(
        [1, 3, 5, 1], abs=0.3
    )
    assert [predictions[n].kept for n in range(4)] == [False, True, True, False]


def test_training_sample_respects_max_rows_and_max_features(spark):
    docs = make_documents_df(spark, ["one two three"] * 50)
    ratings = spark.createDataFrame([(i, i) for i in range(50)], RATINGS_SCHEMA)
    assert len(train_quality_classifier(docs, ratings, max_rows=7).grades) == 7
    assert len(train_quality_classifier(docs, ratings, max_features=4 * 5).grades) == 4


def test_keeps_all_documents_when_ratings_are_empty(spark):
    docs = make_documents_df(spark, ["some text"])
    model = train_quality_classifier(docs, spark.createDataFrame([], RATINGS_SCHEMA))
    assert tuple(grade_documents(docs, model, min_grade=1).first()) == (
        0,
        None,
        None,
        True,
    )
