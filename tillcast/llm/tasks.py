"""Run vectorised functions in Spark tasks on size-bounded blocks of Arrow data."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextvars import Context
from importlib import resources
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.llm import arrays
from tillcast.llm.frames import unique_column_name
from tillcast.sources import files
from tillcast.sources.scratch import scratch_folder

# A step uses a few dozen bytes of memory per input byte. An oversized text gets its own block.
BLOCK_BYTES = 2 << 20
_BYTES_PER_ROW = 64

Columns = Mapping[str, object]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def add_columns(
    rows: DataFrame,
    step: Callable[..., Columns],
    inputs: Sequence[Column],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``step`` to ``inputs`` as Arrow arrays.

    Only ``inputs`` are sent from the JVM to Python. Existing columns named in ``schema`` are
    overwritten.
    """
    spark_schema, arrow_schema = _prepare_udf(rows, schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in _iter_blocks(batch.flatten(), block_bytes):
                yield _to_record_batch(step(*block), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer doesn't rerun it for filters on its output.
    step_udf = F.arrow_udf(process_batches, spark_schema).asNondeterministic()
    input_struct = F.struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    result_col = unique_column_name(rows, "result")
    output_columns = {name: F.col(result_col)[name] for name in spark_schema.names}
    return (
        rows.withColumn(result_col, step_udf(input_struct))
        .withColumns(output_columns)
        .drop(result_col)
    )


def map_blocks(
    rows: DataFrame,
    step: Callable[..., Iterable[Columns]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
    gather: Callable[[Iterator[Columns]], Iterable[Columns]] = iter,
) -> DataFrame:
    """Apply ``step`` to the columns of each block and return the rows it yields.

    ``gather`` can combine or rebatch the outputs of a task's blocks before they are emitted.
    """
    spark_schema, arrow_schema = _prepare_udf(rows, schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            block
            for batch in batches
            for block in _iter_blocks(batch.columns, block_bytes)
        )
        outputs = gather(output for block in blocks for output in step(*block))
        yield from (_to_record_batch(output, arrow_schema) for output in outputs)

    return rows.mapInArrow(process_batches, spark_schema)


def map_chunks(
    rows: DataFrame, step: Callable[..., Columns], schema: str, chunk_rows: int
) -> DataFrame:
    """Like :func:`map_blocks` for narrow rows; ``step`` gets about ``chunk_rows`` rows per call."""
    spark_schema, arrow_schema = _prepare_udf(rows, schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            chunk, num_rows = [first_batch], len(first_batch)
            while num_rows < chunk_rows and (batch := next(batches, None)) is not None:
                chunk.append(batch)
                num_rows += len(batch)
            yield _to_record_batch(
                step(*pa.concat_batches(chunk).columns), arrow_schema
            )

    return rows.mapInArrow(process_batches, spark_schema)


def map_groups(
    rows: DataFrame, keys: Sequence[str], step: Callable[..., Columns], schema: str
) -> DataFrame:
    """Apply ``step`` to each group's non-key columns. The caller must bound the group size."""
    spark_schema, arrow_schema = _prepare_udf(rows, schema)

    def process_group(group: pa.Table) -> pa.Table:
        values = (
            column.combine_chunks() for column in group.drop_columns(list(keys)).columns
        )
        return pa.Table.from_batches([_to_record_batch(step(*values), arrow_schema)])

    return rows.groupBy(*keys).applyInArrow(process_group, spark_schema)


def fold_groups(
    rows: DataFrame, keys: Sequence[str], step: Callable[..., Columns], schema: str
) -> DataFrame:
    """Aggregate each group by calling ``step`` with its key and an iterator of its batches."""
    spark_schema, arrow_schema = _prepare_udf(rows, schema)

    def process_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield _to_record_batch(step(*key, batches), arrow_schema)

    return rows.groupBy(*keys).applyInArrow(process_group, spark_schema)


def _prepare_udf(rows: DataFrame, schema: str) -> tuple[StructType, pa.Schema]:
    _ship_library(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


def _iter_blocks(
    columns: Sequence[pa.Array], block_bytes: int
) -> Iterator[list[pa.Array]]:
    row_sizes = pa.repeat(_BYTES_PER_ROW, len(columns[0])).to_numpy()
    for column in columns:
        if column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            row_sizes = row_sizes + pc.binary_length(column).fill_null(0).to_numpy()
        elif pa.types.is_list(column.type):
            row_sizes = row_sizes + 4 * column.value_lengths().fill_null(0).to_numpy()
    for block in arrays.batch_slices(row_sizes, block_bytes):
        yield [column[block] for column in columns]


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(values: object, data_type: pa.DataType) -> pa.Array:
        if isinstance(values, list):
            return pa.array(values, data_type)
        return (values if isinstance(values, pa.Array) else pa.array(values)).cast(
            data_type, safe=False
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema], schema
    )


def _ship_library(spark: SparkSession) -> None:
    """Distribute this package so executors can import it without having it installed."""
    context = spark.sparkContext
    package = resources.files("tillcast")
    with _ship_lock:
        if context in _shipped_contexts or not isinstance(package, Path):
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in package.rglob("*.py"):
                archive.write(source, source.relative_to(package.parent))
        # Create the folder outside any scratch scope: executors that start later need the file too.
        folder = Context().run(scratch_folder, spark, "library")
        path = files.absolute(spark, f"{folder.path}/tillcast-sources.zip")
        files.create_file(spark, path, zip_buffer.getvalue())
        context.addPyFile(path)
        _shipped_contexts.add(context)
