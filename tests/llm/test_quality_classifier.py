import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, read_sample_rows
from tillcast.llm import ordinal, quality_classifier, queries
from tillcast.llm.texts import Texts

RATINGS_SCHEMA = "doc_id BIGINT, grade DOUBLE"


def build_dense_features(texts, train_indices, grades):
    """Return a dense row per text, selecting and scaling features by correlation with the training ``grades``."""
    sparse = quality_classifier.hashed_features(Texts.of(pa.array(texts)), 18)
    feature_ids, columns = np.unique(sparse.columns, return_inverse=True)
    matrix = np.zeros((len(texts), len(feature_ids)), np.float32)
    matrix[np.arange(len(texts)).repeat(np.diff(sparse.offsets)), columns] = (
        sparse.values
    )
    train_features = matrix[train_indices].astype(float)
    association = np.abs((grades - grades.mean()) / grades.std() @ train_features)
    relevance = np.clip(
        association / np.linalg.norm(train_features, axis=0).clip(1e-9) - 2.5, 0, 4
    )
    return matrix[:, relevance > 0] * relevance[relevance > 0]


def reference_tail_probabilities(matrix, train_indices, grades, penalty=0.3):
    """Fit an ordinal regression by Newton's method and return P(grade >= 1) and P(grade >= 2) per row."""
    design_matrices = [
        np.c_[matrix, np.tile(-unit, (len(matrix), 1))] for unit in np.eye(2)
    ]
    lower = np.where(
        (grades == 2)[:, None],
        design_matrices[1][train_indices],
        design_matrices[0][train_indices],
    )
    upper = np.where(
        (grades == 0)[:, None],
        design_matrices[0][train_indices],
        design_matrices[1][train_indices],
    )
    ridge = np.r_[np.full(matrix.shape[1], penalty), 0, 0]
    params = np.r_[np.zeros(matrix.shape[1]), -0.1, 0.1]
    for _ in range(15):
        a = np.where(grades > 0, 1 / (1 + np.exp(-lower @ params)), 1)
        b = np.where(grades < 2, 1 / (1 + np.exp(-upper @ params)), 0)
        grad_a = a * (1 - a) / (a - b)
        grad_b = b * (1 - b) / (a - b)
        gradients = grad_a[:, None] * lower - grad_b[:, None] * upper
        hessian = np.diag(ridge) + gradients.T @ gradients
        hessian += (
            upper.T * (grad_b * (1 - 2 * b)) @ upper
            - lower.T * (grad_a * (1 - 2 * a)) @ lower
        )
        step = np.linalg.solve(hessian, gradients.sum(axis=0) - ridge * params)
        params += step
    assert np.abs(step).max() < 1e-6
    return [1 / (1 + np.exp(-design @ params)) for design in design_matrices]


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(1)
    num_samples = 20_000
    weights = np.array([1.5, -2.0, 0.0])
    thresholds = np.array([-1.0, 0.5, 2.0])
    features = rng.normal(size=(num_samples, 3))
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=num_samples)
    )
    rows = ordinal.SparseRows(
        np.tile(np.arange(3), num_samples),
        features.ravel(),
        np.arange(num_samples + 1) * 3,
    )
    model = ordinal.fit(
        rows, np.array([1, 2, 3, 5])[levels], 3, penalty=0.01, iterations=100
    )
    assert model.weights == pytest.approx(weights, abs=0.06)
    assert model.thresholds == pytest.approx(thresholds, abs=0.06)
    assert model.expected_grades(np.array([-50.0, 50.0])) == pytest.approx([1, 5])


def test_fit_without_features_predicts_class_priors():
    rows = ordinal.SparseRows(
        np.zeros(0, np.int32), np.zeros(0, np.float32), np.zeros(5, np.int64)
    )
    model = ordinal.fit(rows, np.array([0, 1, 2, 2]), 8, penalty=0.3, iterations=60)
    assert model.weights.tolist() == [0] * 8
    assert model.tails(np.zeros(1))[0] == pytest.approx([1, 0.75, 0.5])


def test_held_out_documents_are_selected_correctly(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    docs = queries.read_corpus_table(spark, data_dir)
    ratings = quality_classifier.grades_from_flags(
        queries.read_corpus_table(spark, data_dir, "labels")
    )
    is_held_out = F.col("doc_id") % 4 == 0
    model = quality_classifier.train(docs, ratings.where(~is_held_out))
    graded = (
        quality_classifier.grade_documents(docs, model)
        .join(ratings.where(is_held_out), "doc_id")
        .toPandas()
    )
    is_top_grade = graded["grade"] == 2
    assert graded["kept"][is_top_grade].mean() > 0.98
    assert graded["kept"][~is_top_grade].mean() < 0.05
    assert (graded["expected_grade"] - graded["grade"]).abs().mean() < 0.1


def test_query_grades_every_document_and_agrees_with_labels(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_grades(spark, sample_dir).collect()
    }
    assert rows_by_id.keys() == {doc["doc_id"] for doc in read_sample_rows(sample_dir)}
    assert all(
        2 * row.tail_probability <= row.expected_grade + 1e-9
        for row in rows_by_id.values()
    )
    labels = read_sample_rows(sample_dir, "labels")
    matches_label = [
        rows_by_id[row["doc_id"]].kept == (row["quality"] > row["toxic"])
        for row in labels
    ]
    assert np.mean(matches_label) > 0.95


def test_query_matches_dense_reference_fit(spark, sample_dir):
    docs = sorted(read_sample_rows(sample_dir), key=lambda doc: doc["doc_id"])
    labels = read_sample_rows(sample_dir, "labels")
    train_indices = np.searchsorted(
        [doc["doc_id"] for doc in docs], [row["doc_id"] for row in labels]
    )
    grades = np.array([row["quality"] + 1 - row["toxic"] for row in labels])
    matrix = build_dense_features([doc["text"] for doc in docs], train_indices, grades)
    p_at_least_1, p_at_least_2 = reference_tail_probabilities(
        matrix, train_indices, grades
    )

    actual = queries.quality_grades(spark, sample_dir).toPandas().sort_values("doc_id")
    assert actual["tail_probability"].to_numpy() == pytest.approx(
        p_at_least_2, abs=0.01
    )
    assert actual["expected_grade"].to_numpy() == pytest.approx(
        p_at_least_1 + p_at_least_2, abs=0.01
    )


def test_long_text_is_graded_without_truncation(spark):
    texts = [random_text(i, 40) + " spam!!" * (i % 2 * 10) for i in range(40)]
    ratings = spark.createDataFrame(
        [(i, 1.0 - i % 2) for i in range(40)], RATINGS_SCHEMA
    )
    model = quality_classifier.train(documents(spark, texts), ratings, hash_bits=12)
    long_text = random_text(99, 400_000)
    graded = quality_classifier.grade_documents(
        documents(spark, [long_text, long_text + " spam!!" * 200_000]), model
    )
    clean_row, spam_row = graded.orderBy("doc_id").select("score").collect()
    assert spam_row.score < clean_row.score


def test_train_handles_edge_case_inputs_and_sample_limits(spark):
    texts = [
        random_text(i, 40) + " spam!!" * (i % 3 * 10) for i in range(90)
    ] + EDGE_CASE_TEXTS
    valid_ratings = [(i, 2.0 - i % 3) for i in range(90)]
    edge_case_ratings = [
        (0, 2.0),
        (None, 1.0),
        (1, None),
        (2, float("nan")),
        (999, 7.0),
        (90, 0.0),
    ]
    docs = documents(spark, texts)
    ratings = spark.createDataFrame(valid_ratings + edge_case_ratings, RATINGS_SCHEMA)
    model = quality_classifier.train(docs, ratings, hash_bits=12)
    assert model.grades.tolist() == [0, 1, 2]
    selected = quality_classifier.select_documents(docs, model, at_least=1).collect()
    assert {row.doc_id for row in selected if row.doc_id < 93} == {
        i for i in range(90) if i % 3 < 2
    }
    assert len(quality_classifier.train(docs, ratings, max_examples=1).grades) <= 1
    assert len(quality_classifier.train(docs, ratings, max_entries=50).grades) <= 2


def test_model_without_ratings_keeps_all_non_null_texts(spark):
    docs = documents(spark, ["some text", None])
    model = quality_classifier.train(docs, spark.createDataFrame([], RATINGS_SCHEMA))
    rows = quality_classifier.grade_documents(docs, model).orderBy("doc_id").collect()
    assert [(row.tail_probability, row.kept) for row in rows] == [
        (None, True),
        (None, False),
    ]
