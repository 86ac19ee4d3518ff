"""Compare whitening with reference results from NumPy and exact integer arithmetic."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import read_sample_rows
from tillcast.llm import queries, whitening

INVALID_EMBEDDINGS = [
    None,
    [],
    [1.0],
    [1.0] * 5 + [None],
    [1.0] * 5 + [math.nan],
    [math.inf] * 6,
]


def embeddings(spark, vectors: list):
    return spark.createDataFrame(
        enumerate(vectors), "vec_id BIGINT, embedding ARRAY<DOUBLE>"
    )


def reference_whiten(train: np.ndarray, vectors: np.ndarray, n_components: int):
    centred = train - train.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(train))
    variance_ratios = variances[::-1][:n_components] / variances.sum()
    axes = axes[:, ::-1][:, :n_components]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), range(n_components)])
    return (vectors - train.mean(axis=0)) @ axes / np.sqrt(
        variance_ratios * variances.sum()
    ), variance_ratios


@pytest.mark.parametrize("block_entries", [6 * 17, whitening.BLOCK_ENTRIES])
def test_whitening_matches_reference_across_block_sizes(spark, block_entries):
    rng = np.random.default_rng(1)
    points = 1e6 + rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))
    points = np.vstack([points, np.tile(points[0], (150, 1))])
    extra_cols = {
        name: F.lit(name) for name in ("index", "found", "vector", "block", "whitened")
    }
    df = (
        embeddings(spark, points.tolist() + INVALID_EMBEDDINGS)
        .withColumns(extra_cols)
        .repartition(5)
    )

    model = whitening.fit(df, 4, block_entries=block_entries)
    whitened_df = whitening.whiten(df, model, block_entries=block_entries)
    actual = whitened_df.orderBy("vec_id").collect()

    expected, variance_ratios = reference_whiten(points, points, 4)
    assert model.count == len(points) and whitened_df.columns == df.columns
    np.testing.assert_allclose(
        [row.whitened for row in actual[: len(points)]], expected, atol=1e-7
    )
    np.testing.assert_allclose(model.explained, variance_ratios)
    assert [row.whitened for row in actual[len(points) :]] == [None] * len(
        INVALID_EMBEDDINGS
    )
    assert all(
        row[name] == name for row in actual for name in ("index", "found", "vector")
    )
    assert (
        whitening.identity_error(whitened_df)
        < 1e-9
        < 1
        < whitening.identity_error(df, "embedding")
    )
    assert whitening.whiten(df.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        ([None, []], [None, None]),
        ([[0.1, 0.7]] * 3, [[], [], []]),
        ([[0.0, 0.0, 5.0], [3.0, 4.0, 5.0]], [[-1.0], [1.0]]),
    ],
    ids=["no rows", "no usable rows", "copies", "a line"],
)
def test_drops_zero_variance_components(spark, vectors, expected):
    df = embeddings(spark, vectors)
    actual = whitening.whiten(df, whitening.fit(df)).orderBy("vec_id").collect()
    assert [row.whitened for row in actual] == [
        row and pytest.approx(row) for row in expected
    ]


def test_equal_variances_yield_identity_covariance(spark):
    df = embeddings(spark, np.vstack([np.eye(3), -np.eye(3)]).tolist())
    model = whitening.fit(df)
    np.testing.assert_allclose(model.explained, [1 / 3] * 3)
    assert whitening.identity_error(whitening.whiten(df, model)) < 1e-12


def test_deviation_is_null_on_int64_overflow(spark):
    df = whitening.quantize_vectors(
        embeddings(spark, [[0.0], [2.0**40], [2.0**41], [1e30]]), 1, 7
    )
    deviation = whitening.exact_deviation(df, whitening.fit(df))
    actual = df.orderBy("vec_id").select("embedding", deviation).collect()
    assert actual == [([7], None), ([2**40 + 7], 0), ([2**41 + 7], None), (None, None)]


def write_embeddings(data_dir, vectors: list) -> str:
    columns = {
        "vec_id": pa.array(range(len(vectors)), pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    pq.write_table(pa.table(columns), data_dir / "embeddings.parquet")
    return str(data_dir)


def test_query_fits_on_deduplicated_quantized_vectors(spark, sample_dir, tmp_path):
    vectors = [row["embedding"] for row in read_sample_rows(sample_dir, "embeddings")]
    vectors += [vectors[0]] * 200
    data_dir = write_embeddings(
        tmp_path, [*vectors, None, [math.nan] * 64, [None] * 64]
    )
    actual = (
        queries.whitened_embeddings(spark, data_dir)
        .orderBy("vec_id", "component")
        .toPandas()
    )

    quantized = np.floor(64 * np.array(vectors)).astype(np.int64) + 1_000_000
    train = np.unique(quantized, axis=0)
    expected, variance_ratios = reference_whiten(train, quantized, 16)
    deviations = ((len(train) * quantized - train.sum(axis=0)) ** 2).sum(axis=1)
    assert actual["component"].tolist() == [*range(1, 17)] * len(vectors)
    assert set(actual["n"]) == {len(train)}
    assert actual["deviation"].tolist() == np.repeat(deviations, 16).tolist()
    np.testing.assert_allclose(actual["whitened"], expected.ravel(), atol=1e-8)
    np.testing.assert_allclose(
        actual["explained"], np.tile(variance_ratios, len(vectors))
    )
    assert (
        actual["identity_error"].nunique() == 1
        and 0 < actual["identity_error"][0] < 1e-10
    )


def test_query_returns_no_rows_for_empty_table(spark, tmp_path):
    assert (
        queries.whitened_embeddings(spark, write_embeddings(tmp_path, [])).collect()
        == []
    )
