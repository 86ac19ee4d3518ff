"""DataFrame steps that the operators share."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import wraps
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.numbers import all_of
from tillcast.sources.scratch import scratch_folder, scratch_scope

Operator = Callable[[DataFrame], DataFrame]

SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, `end`: BIGINT>>"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_active_writers: dict[SparkSession, tuple[int, str]] = {}
_writers_lock = Lock()


def text() -> Column:
    """A document's text, with null read as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def doc_id() -> Column:
    return F.col("doc_id").cast("long")


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A column name like ``name`` that ``rows`` doesn't have, in any case."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def filter_by_operator(
    docs: DataFrame, operator: Operator, condition: Column
) -> DataFrame:
    """The rows of ``docs``, as they were, whose results from ``operator`` meet ``condition``."""
    results, original = _apply_preserving_columns(docs, operator)
    return results.where(condition).select(*original.values())


def rewrite_text(docs: DataFrame, operator: Operator, new_text: Column) -> DataFrame:
    """``docs`` with a text made from the results of ``operator``, and ``n_chars`` to match."""
    results, columns = _apply_preserving_columns(docs, operator)
    columns["text"] = new_text.alias("text")
    if "n_chars" in columns:
        same = new_text.eqNullSafe(F.col("text"))
        n_chars = F.when(same, columns["n_chars"]).otherwise(F.length(new_text))
        columns["n_chars"] = n_chars.alias("n_chars")
    return results.select(*columns.values())


def _apply_preserving_columns(
    docs: DataFrame, operator: Operator
) -> tuple[DataFrame, dict[str, Column]]:
    """The results of ``operator``, and by name the columns of ``docs`` among them.

    No operator replaces the text. The other columns are kept safe in a struct.
    """
    aside = unique_column_name(docs, "original")
    others = (
        "`" + name.replace("`", "``") + "`" for name in docs.columns if name != "text"
    )
    results = operator(docs.withColumn(aside, F.struct(*others)))
    original = {name: F.col(aside)[name].alias(name) for name in docs.columns}
    return results, original | {"text": F.col("text")}


def replace_spans(
    string: Column, spans: Column, substitute: Callable[[Column], Column]
) -> Column:
    """``string`` with sorted, disjoint spans of code points replaced by ``substitute(span)``.

    Slices are taken from UTF-32, where a position is found without reading all that precedes it.
    """

    def splice(wide: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            part = F.substring(
                wide, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            # The decoder drops one byte order mark, which must not be the text's own.
            return F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), part), "UTF-32")

        def up_to_end_of(span: Column, place: Column) -> Column:
            after = F.coalesce(F.get(spans, place - 1)["end"], F.lit(0))
            return F.concat(between(after, span["start"]), substitute(span))

        rest = between(F.element_at(spans, -1)["end"], F.length(wide) / 4)
        return F.concat(F.array_join(F.transform(spans, up_to_end_of), ""), rest)

    wide = F.array(F.encode(F.make_valid_utf8(string), "UTF-32"))
    return F.when(F.size(spans) > 0, F.transform(wide, splice)[0]).otherwise(string)


def look_up(
    rows: DataFrame,
    table: DataFrame,
    keys: Mapping[str, Column],
    strategy: str = "shuffle_hash",
) -> tuple[DataFrame, str]:
    """Give each row its match in ``table``, which has one row per key, as a new struct column.

    ``keys`` maps the table's key columns to expressions on ``rows``; nulls match each other.
    Returns the rows and the new column's name. Only the table is hashed and nothing is sorted, so
    wide rows stream through, and adaptive execution can split a crowded key.
    """
    found = unique_column_name(rows, "found")
    wanted = unique_column_name(rows, "wanted")
    # Keys are worked out before the shuffle, so a text that serves only for its key stays behind.
    keyed = rows.withColumn(
        wanted, F.struct(*(key.alias(name) for name, key in keys.items()))
    )
    packed = table.select(F.struct(*table.columns).alias(found))
    same = all_of(F.col(wanted)[name].eqNullSafe(F.col(found)[name]) for name in keys)
    return keyed.join(packed.hint(strategy), same, "left").drop(wanted), found


def look_up_subset(
    some: DataFrame, others: DataFrame, table: DataFrame, keys: Mapping[str, Column]
) -> tuple[DataFrame, str]:
    """Like :func:`look_up` for a table in two parts. ``others`` have no match and don't move."""
    joined, found = look_up(some, table, keys)
    no_match = F.lit(None).cast(joined.schema[found].dataType)
    return joined.union(others.withColumn(found, no_match)), found


def stored(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a function of a DataFrame write its result to the shared folder and read it back.

    The copy cuts the lineage and outlives lost executors. Once it is complete, the shuffle files
    and the tables stored along the way are released, so each phase reuses the last one's disk.
    """

    @wraps(build)
    def run(rows: DataFrame, *args, **options) -> DataFrame:
        spark = rows.sparkSession
        path = f"{scratch_folder(spark, build.__name__.strip('_')).path}/data"
        with scratch_scope():
            result = build(rows, *args, **options)
            with _shuffle_cleanup_enabled(spark):
                result.write.parquet(path, compression="zstd")
        return spark.read.schema(result.schema).parquet(path)

    return run


@stored
def store(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once; see :func:`stored`."""
    return rows


def ensure_deterministic(rows: DataFrame) -> DataFrame:
    """``rows`` such that a retried task reads the same ones in the same order.

    A filtered and projected scan of files is so already. Anything else is stored.
    """
    source = plan = rows._jdf.queryExecution().optimizedPlan()
    while source.nodeName() in ("Project", "Filter"):
        source = source.child()
    is_scan = source.nodeName() == "LogicalRelation" and rows.inputFiles()
    return rows if is_scan and plan.deterministic() else store(rows)


def total(rows: DataFrame, amount: Column) -> int:
    return rows.agg(F.sum(amount)).first()[0] or 0


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Keep the clean-up on while any thread writes a phase; the last one out restores it."""
    with _writers_lock:
        writers, before = _active_writers.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_CONF),
        )
        _active_writers[spark] = writers + 1, before
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _writers_lock:
            writers, before = _active_writers.pop(spark)
            if writers > 1:
                _active_writers[spark] = writers - 1, before
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, before)
