"""Predefined corpus queries over a directory of Parquet tables, using default parameters.

Each takes ``(spark, data_dir)``. Texts and lists are reported as SHA-256 digests, so that runs can
be compared without copying the corpus; call the operators directly for the full output.
"""

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import (
    byte_bpe,
    frames,
    quality_classifier,
    sentence_pieces,
    tasks,
    whitening,
)
from tillcast.llm.collocations import mine_collocations
from tillcast.llm.decontamination import find_contamination
from tillcast.llm.identifiers import IDENTIFIERS
from tillcast.llm.near_duplicates import near_duplicate_classes
from tillcast.llm.quality_rules import apply_rules
from tillcast.llm.sanitisation import sanitise
from tillcast.llm.secret_scan import PATTERN_KINDS, find_secrets
from tillcast.llm.substring_dedup import remove_repeated_passages
from tillcast.llm.suffix_dedup import remove_repeated_bytes
from tillcast.sources.tables import table_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark, and the items it matches."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_corpus_table(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _size("item_ids").alias("n_items"),
        _digest(F.array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-word passages found in an earlier document."""
    kept_words = F.array_remove(
        F.split(F.translate("kept_text", "\t\n\v\f\r", " " * 5), " "), ""
    )
    return remove_repeated_passages(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        _digest(F.array_join(kept_words, " ")).alias("kept_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-byte substrings found in an earlier document."""
    return remove_repeated_bytes(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _size("removed_bytes").alias("n_spans"),
        _digest(F.col("kept_bytes")).alias("kept_sha256"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SentencePiece token ids, including EOS, and the decoded text."""
    model = sentence_pieces.load_model(spark)
    return sentence_pieces.round_trip(read_corpus_table(spark, data_dir), model).select(
        "doc_id",
        _size("token_ids").alias("n_tokens"),
        _digest(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _digest(F.col("decoded")).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials detected in each document, by pattern or through assignments."""
    return _span_report(find_secrets(read_corpus_table(spark, data_dir)), PATTERN_KINDS)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's cluster of exact and near duplicates, and whether it is canonical."""
    clusters = near_duplicate_classes(read_corpus_table(spark, data_dir))
    is_canonical = F.col("class_id").eqNullSafe(F.col("doc_id"))
    return clusters.select("doc_id", "class_id", is_canonical.alias("kept"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's personal identifiers and the terms that would disclose them."""
    kinds = [identifier.name for identifier in IDENTIFIERS]
    return _span_report(sanitise(read_corpus_table(spark, data_dir)), kinds)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics and whether it meets its language and source's limits."""
    return apply_rules(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's expected grade and probability of being high quality and non-toxic."""
    docs = read_corpus_table(spark, data_dir)
    ratings = quality_classifier.grades_from_flags(
        read_corpus_table(spark, data_dir, "labels")
    )
    graded = quality_classifier.grade_documents(
        docs, quality_classifier.train(docs, ratings)
    )
    return graded.select("doc_id", "expected_grade", "tail_probability", "kept")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 highest-scoring collocations per language.

    ``a`` is the phrase count, ``l`` and ``r`` the counts of its parts, ``n`` the total word count.
    """
    collocations = mine_collocations(read_corpus_table(spark, data_dir))
    count_columns = {
        "a": "count",
        "l": "left_count",
        "r": "right_count",
        "n": "lang_words",
    }
    renamed = (F.col(name).alias(alias) for alias, name in count_columns.items())
    return collocations.select("lang", "rank", "phrase", *renamed, "score")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's 16 leading whitened components, with the whitening error.

    Vectors are quantised first, and the quantised vectors are deduplicated before fitting.
    """
    quantised = whitening.quantize_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), 64, 1_000_000
    )
    vectors = quantised.where(F.col("embedding").isNotNull()).select(
        "vec_id", "embedding"
    )
    distinct_vectors = frames.store(vectors.select("embedding").distinct())
    model = whitening.fit(distinct_vectors, components=16)
    whitened = whitening.whiten(vectors, model)
    error = whitening.identity_error(whitened.dropDuplicates(["embedding"]))

    component = F.col("place") + 1
    return (
        whitened.withColumn(
            "deviation", whitening.exact_deviation(distinct_vectors, model)
        )
        .select(
            "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
        )
        .select(
            "vec_id",
            component.alias("component"),
            F.lit(model.count).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.element_at(F.lit(model.explained), component).alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte-level BPE token ids and the decoded bytes."""
    docs = read_corpus_table(spark, data_dir)
    encoded = byte_bpe.round_trip(docs, byte_bpe.load_ranks(spark)).select(
        "doc_id", "token_ids", _digest(F.col("decoded")).alias("decoded_sha256")
    )
    schema = "n_tokens BIGINT, ids_sha256 STRING"
    with_digests = tasks.add_columns(encoded, _digest_ids, [F.col("token_ids")], schema)
    return with_digests.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def _digest_ids(token_ids: pa.ListArray) -> tasks.Columns:
    """Return each list's length and the digest of its ids as little-endian 32-bit integers."""
    lengths = token_ids.value_lengths().to_numpy()
    rows = np.split(
        token_ids.flatten().to_numpy().astype("<u4"), np.cumsum(lengths)[:-1]
    )
    return {
        "n_tokens": lengths,
        "ids_sha256": [hashlib.sha256(row).hexdigest() for row in rows],
    }


def _span_report(annotated_docs: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Report the span count for each of ``kinds``, a digest of those spans, and all spans as text."""

    def filter_spans(*span_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*span_kinds))

    def format_spans(spans: Column | str) -> Column:
        labels = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(labels, ",")

    return annotated_docs.select(
        "doc_id",
        *(_size(filter_spans(kind)).alias(f"n_{kind}") for kind in kinds),
        _digest(format_spans(filter_spans(*kinds))).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def _digest(value: Column) -> Column:
    return F.sha2(value, 256)


def _size(array: Column | str) -> Column:
    return F.size(array).cast("long")
