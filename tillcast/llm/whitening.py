"""PCA whitening: rotate and scale embeddings to uncorrelated components with unit variance.

The centred vectors form the rows of a distributed :mod:`block matrix
<tillcast.llm.block_matrices>`. Its Gram matrix gives the covariance, which is small enough to
decompose on the driver, and a second block multiplication projects the rows.

A vector is *valid* if it is non-null and non-empty, has the most common dimension, and contains
only non-null, finite entries of magnitude at most 1e100.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import array_literal
from tillcast.llm import frames
from tillcast.llm.block_matrices import RowBlocks, add_row_index
from tillcast.sources.scratch import scratch_scope

# The covariance matrix takes 128 MB at this dimension.
MAX_DIMENSIONS = 4096
# 1 MiB per block. MLlib lists all blocks on the driver, so increase it for terabyte-scale matrices.
BLOCK_ENTRIES = 1 << 17

_MAX_ABS_ENTRY = 1e100
# Variances below this fraction of the largest are rounding noise, which whitening would amplify.
_MIN_VARIANCE = 1e-12


@dataclass(frozen=True, eq=False)
class WhiteningModel:
    """The result of :func:`fit` on ``count`` vectors. ``matrix`` has one column per component."""

    count: int
    mean: np.ndarray
    matrix: np.ndarray
    explained: np.ndarray


def fit(
    rows: DataFrame,
    components: int | None = None,
    column: str = "embedding",
    block_entries: int = BLOCK_ENTRIES,
) -> WhiteningModel:
    """Fit the top principal ``components`` of the valid vectors, ordered by descending variance.

    Uses the population covariance, including duplicate rows. Zero-variance directions are
    dropped, so an empty table or identical vectors yield no components. Each component's
    largest-magnitude entry is positive; the basis is arbitrary where variances are tied.
    """
    count, mean, covariance = _compute_moments(rows, column, block_entries)
    variances, eigenvectors = np.linalg.eigh(covariance)
    top = np.flatnonzero(variances > _MIN_VARIANCE * variances.max(initial=0))[::-1][
        :components
    ]
    signs = np.array(
        [np.sign(vector[np.abs(vector).argmax()]) for vector in eigenvectors.T[top]]
    )
    matrix = eigenvectors[:, top] * signs / np.sqrt(variances[top])
    return WhiteningModel(count, mean, matrix, variances[top] / covariance.trace())


@frames.stored
def whiten(
    rows: DataFrame,
    model: WhiteningModel,
    column: str = "embedding",
    block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Add ``whitened``: the centred vector projected onto the components, scaled to unit variance.

    The result is null for invalid vectors. All rows are preserved, including duplicates. An
    existing ``whitened`` column is replaced, and all other columns are kept.
    """
    dim, vector = len(model.mean), _as_vector(column)
    is_valid = _is_valid_vector(vector, dim)
    if not model.matrix.size:
        return rows.withColumn(
            "whitened", F.when(is_valid, F.array().cast("array<double>"))
        )

    index_col = frames.unique_column_name(rows, "index")
    indexed, count = add_row_index(rows, index_col)
    centred = F.when(is_valid, _subtract_mean(vector, model.mean)).otherwise(
        F.array_repeat(F.lit(0.0), dim)
    )
    matrix = indexed.select(F.col(index_col).alias("index"), centred.alias("vector"))
    projected = RowBlocks.of(matrix, max(count, 1), dim, block_entries).times(
        model.matrix
    )
    joined, lookup_col = frames.look_up(
        indexed, projected, {"index": F.col(index_col)}, "merge"
    )
    return joined.withColumn(
        "whitened", F.when(is_valid, F.col(lookup_col)["vector"])
    ).drop(index_col, lookup_col)


def identity_error(rows: DataFrame, column: str = "whitened") -> float:
    """Return the maximum absolute deviation of the valid vectors' covariance from the identity."""
    _, mean, covariance = _compute_moments(rows, column, BLOCK_ENTRIES)
    return float(np.abs(covariance - np.eye(len(mean))).max(initial=0))


def quantize_vectors(
    rows: DataFrame, scale: int, zero_point: int, column: str = "embedding"
) -> DataFrame:
    """Quantize each entry ``c`` to the integer ``floor(scale * c) + zero_point``.

    A vector becomes null if any entry is null, is not finite or would overflow a 64-bit integer.
    """
    scaled = F.transform(_as_vector(column), lambda entry: entry * scale)
    in_range = F.forall(
        scaled, lambda entry: F.abs(entry) < float(2**63 - 1024 - abs(zero_point))
    )
    quantized = F.transform(scaled, lambda entry: F.floor(entry) + zero_point)
    return rows.withColumn(column, F.when(in_range, quantized))


def exact_deviation(
    train_df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> Column:
    """Return an integer vector's squared distance to the mean of ``train_df``, times count squared.

    The result is an integer, so it is reproducible across machines. It is null on 64-bit overflow.
    """
    if not model.count:
        return F.lit(None).cast("long")
    valid_df = train_df.where(_is_valid_vector(_as_vector(column), len(model.mean)))
    entries = valid_df.select(F.posexplode(column))
    sums = sorted(
        entries.groupBy("pos").agg(F.sum(F.col("col").cast("decimal(28, 0)"))).collect()
    )
    # Split each sum into count * quotient + remainder so no intermediate far exceeds the result.
    quotients, remainders = np.array(
        [divmod(int(total), model.count) for _, total in sums], np.int64
    ).T

    def squared_deviation(entry: Column, i: Column) -> Column:
        scaled = F.try_multiply(
            F.try_subtract(entry, array_literal(quotients)[i]), F.lit(model.count)
        )
        deviation = F.try_subtract(scaled, array_literal(remainders)[i])
        return F.try_multiply(deviation, deviation)

    total = F.aggregate(
        F.transform(column, squared_deviation), F.lit(0).cast("long"), F.try_add
    )
    return F.when(F.size(column) == len(quotients), total)


@scratch_scope()
def _compute_moments(
    rows: DataFrame, column: str, block_entries: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the count, mean and covariance of the valid vectors."""
    vector = F.col("vector")
    vectors = rows.select(_as_vector(column).alias("vector"))
    dim_counts = (
        vectors.where(_is_valid_vector(vector))
        .groupBy(F.size(vector).alias("width"))
        .count()
    )
    dim, count = dim_counts.orderBy(F.desc("count"), F.desc("width")).first() or (0, 0)
    if not count:
        return 0, np.zeros(0), np.zeros((0, 0))
    if dim > MAX_DIMENSIONS:
        raise ValueError(
            f"the covariance of {dim} dimensions is too large for the driver"
        )

    indexed, _ = add_row_index(vectors.where(_is_valid_vector(vector, dim)), "index")
    # Clamp the mean to [min, max] so rounding can't give a constant dimension non-zero variance.
    clamped_mean = F.greatest(F.min("col"), F.least(F.max("col"), F.avg("col")))
    dim_means = indexed.select(F.posexplode(vector)).groupBy("pos").agg(clamped_mean)
    mean = np.array([value for _, value in sorted(dim_means.collect())])
    centred = indexed.withColumn("vector", _subtract_mean(vector, mean))
    return (
        count,
        mean,
        RowBlocks.of(centred, count, dim, block_entries).scatter() / count,
    )


def _as_vector(column: str) -> Column:
    return F.col(column).cast("array<double>")


def _is_valid_vector(vector: Column, dim: int | None = None) -> Column:
    has_valid_size = (
        F.size(vector) > 0 if dim is None else F.size(vector) == (dim or -1)
    )
    return has_valid_size & F.forall(
        vector, lambda entry: F.abs(entry) <= _MAX_ABS_ENTRY
    )


def _subtract_mean(vector: Column, mean: np.ndarray) -> Column:
    return F.zip_with(
        vector, array_literal(mean), lambda entry, dim_mean: entry - dim_mean
    )
