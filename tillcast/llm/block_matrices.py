"""Pack indexed vectors into an MLlib ``BlockMatrix`` and compute the two products for whitening.

Blocks are built and unpacked with Spark expressions, so no entry passes through Python.
Multiplication holds all of a task's blocks in memory, so the task count scales with matrix size.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tillcast.functions.numbers import array_literal
from tillcast.llm import arrays, frames
from tillcast.session import get_parallelism
from tillcast.sources.scratch import scratch_folder

_ENTRIES_PER_TASK = 1 << 21
# The stride of monotonically_increasing_id between consecutive partitions.
_IDS_PER_TASK = 1 << 33
# The type tag of a dense matrix in MLlib's serialized format.
_DENSE_MATRIX_TYPE = 1


@dataclass(frozen=True)
class RowBlocks:
    """A materialized matrix of ``count`` blocks, each of ``height`` rows and ``width`` columns."""

    blocks: DataFrame
    count: int
    height: int
    width: int
    tasks: int

    @classmethod
    def of(
        cls, df: DataFrame, num_rows: int, width: int, max_entries: int
    ) -> "RowBlocks":
        """Pack rows of ``index`` and ``vector`` into blocks of up to ``max_entries`` entries.

        The last block is zero-padded.
        """
        height = max(1, min(num_rows, max_entries // width))
        values = F.flatten(
            F.sort_array(F.collect_list(F.struct("index", "vector")))["vector"]
        )
        padded = F.concat(
            values, F.array_repeat(F.lit(0.0), height * width - F.size(values))
        )
        num_blocks = math.ceil(num_rows / height)
        tasks_by_size = math.ceil(num_rows * width / _ENTRIES_PER_TASK)
        num_tasks = min(
            num_blocks, max(tasks_by_size, get_parallelism(df.sparkSession))
        )
        blocks = (
            df.withColumn("block", _int_div(F.col("index"), height))
            .repartition(num_tasks, "block")
            .groupBy("block")
            .agg(_dense_matrix_struct(height, width, padded))
        )
        return cls(_to_mllib_matrices(blocks), num_blocks, height, width, num_tasks)

    def scatter(self) -> np.ndarray:
        """Compute the scatter matrix ``X.T @ X``."""
        matrix = _build_block_matrix(
            self.blocks,
            F.col("block"),
            F.lit(0),
            (self.count, 1),
            (self.height, self.width),
        )
        # The result is a single block, so parallelize over the inner dimension.
        # Only the JVM's ``multiply`` accepts ``numMidDimSplits``.
        product = _to_java_matrix(matrix.transpose()).multiply(
            _to_java_matrix(matrix), self.tasks
        )
        return BlockMatrix(product, self.width, self.width).toLocalMatrix().toArray()

    def times(self, factor: np.ndarray) -> DataFrame:
        """Multiply by the small matrix ``factor`` and return each row's ``index`` and ``vector``.

        MLlib partitions a product into square tiles, so a single block column would get few tasks.
        The blocks are arranged in a square grid instead, with ``factor`` repeated along the
        diagonal of a matching block matrix.
        """
        grid_size = math.isqrt(self.count - 1) + 1
        num_cols = factor.shape[1]
        block = F.col("block")
        grid = (grid_size, grid_size)
        left = _build_block_matrix(
            self.blocks,
            _int_div(block, grid_size),
            block % grid_size,
            grid,
            (self.height, self.width),
        )
        factor_blocks = self.blocks.sparkSession.range(
            grid_size, numPartitions=1
        ).select(
            F.col("id").alias("block"),
            _dense_matrix_struct(self.width, num_cols, array_literal(factor.ravel())),
        )
        diagonal = _to_mllib_matrices(factor_blocks).repartition(self.tasks)
        product = left.multiply(
            _build_block_matrix(diagonal, block, block, grid, factor.shape)
        )

        def extract_row(values: Column, row: Column) -> Column:
            # Product blocks are stored in column-major order.
            return F.transform(
                _index_sequence(num_cols),
                lambda column: values[column * self.height + row],
            )

        unpacked = F.transform(
            _index_sequence(self.height), lambda row: extract_row(F.col("values"), row)
        )
        return (
            callMLlibFunc("getMatrixBlocks", _to_java_matrix(product))
            .toDF("at", "matrix")
            .select(
                (F.col("at._1") * grid_size + F.col("at._2"))
                .cast("long")
                .alias("block"),
                F.unwrap_udt("matrix")["values"].alias("values"),
            )
            .select("block", F.posexplode(unpacked).alias("row", "vector"))
            .select((block * self.height + F.col("row")).alias("index"), "vector")
        )


def add_row_index(df: DataFrame, index_col: str) -> tuple[DataFrame, int]:
    """Materialize ``df``, add a contiguous zero-based ``index_col``, and also return the row count.

    Each index is the row's position in its partition plus the row count of all earlier partitions.
    """
    materialized_df = frames.store(
        df.withColumn(index_col, F.monotonically_increasing_id())
    )
    partition_id = _int_div(F.col(index_col), _IDS_PER_TASK)
    local_index = F.col(index_col) % _IDS_PER_TASK
    partition_ids, row_counts = (
        col.to_numpy()
        for col in materialized_df.groupBy(partition_id).count().toArrow().columns
    )
    offsets = arrays.lengths_to_offsets(
        np.bincount(partition_ids, row_counts).astype(np.int64)
    )
    return materialized_df.withColumn(
        index_col, array_literal(offsets)[partition_id] + local_index
    ), int(offsets[-1])


def _dense_matrix_struct(height: int, width: int, row_major_values: Column) -> Column:
    field_values = (
        _DENSE_MATRIX_TYPE,
        height,
        width,
        None,
        None,
        row_major_values,
        True,
    )
    fields = zip(MatrixUDT.sqlType(), map(F.lit, field_values), strict=True)
    return F.struct(
        *(
            value.cast(field.dataType.simpleString()).alias(field.name)
            for field, value in fields
        )
    ).alias("matrix")


def _to_mllib_matrices(blocks: DataFrame) -> DataFrame:
    """Write indexed blocks to Parquet and read them back as ``MatrixUDT``."""
    spark = blocks.sparkSession
    path = f"{scratch_folder(spark, 'blocks').path}/data"
    blocks.write.parquet(path)
    schema = StructType().add("block", LongType()).add("matrix", MatrixUDT())
    return spark.read.schema(schema).parquet(path)


def _build_block_matrix(
    blocks: DataFrame,
    row: Column,
    column: Column,
    grid: tuple[int, int],
    shape: tuple[int, int],
) -> BlockMatrix:
    """Arrange ``blocks`` of the same ``shape`` in a ``grid``, treating missing blocks as zero."""
    indexed_blocks = blocks.select(
        F.struct(row.cast("long"), column.cast("long")), "matrix"
    )
    size = (grid[0] * shape[0], grid[1] * shape[1])
    return BlockMatrix(
        callMLlibFunc("createBlockMatrix", indexed_blocks, *shape, *size), *shape
    )


def _to_java_matrix(matrix: BlockMatrix):
    return matrix._java_matrix_wrapper._java_model


def _index_sequence(count: int) -> Column:
    return F.sequence(F.lit(0), F.lit(count - 1))


def _int_div(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))
