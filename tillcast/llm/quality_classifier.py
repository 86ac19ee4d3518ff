"""Train an ordinal quality model on hashed text features, and filter documents by its output."""

import string
from dataclasses import replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm import arrays, frames, ordinal, tasks
from tillcast.llm.ordinal import OrdinalModel, SparseRows
from tillcast.llm.texts import Texts, Words, byte_class

_WORD_BYTES = byte_class(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
)
_STEM_BYTES = 6
_REPEAT_WINDOW_WORDS = 4
_Z_SCORE_THRESHOLD = 2.5
_MAX_RELEVANCE = 4
_EXAMPLES_PER_BATCH = 256
_SCORE_SCHEMA = "score DOUBLE, expected_grade DOUBLE, tail_probability DOUBLE"


def grades_from_flags(labels: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a 0-2 ``grade``: one point each for ``quality`` and not ``toxic``."""
    return labels.select(
        "doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade")
    )


def train(
    docs: DataFrame,
    ratings: DataFrame,
    hash_bits: int = 18,
    max_examples: int = 20_000,
    max_entries: int = 8_000_000,
    penalty: float = 0.3,
    iterations: int = 60,
) -> OrdinalModel:
    """Fit ordinal regression weights and thresholds to ``ratings`` (``doc_id``, ``grade``).

    Training runs on the driver on a bounded, hash-based sample: at most ``max_examples`` ratings,
    further limited to ``max_entries`` feature entries in total. Texts are not truncated.

    Ratings without an id, a finite grade or a matching document are dropped. Conflicting ratings
    of a document are all used, and identical rows are deduplicated. A null text has no features.
    """
    grade = F.col("grade").cast("double")
    labels = ratings.select(frames.doc_id().alias("doc_id"), grade.alias("grade"))
    labels = labels.where(
        F.col("doc_id").isNotNull() & (F.abs(grade) < float("inf"))
    ).distinct()
    sample = frames.store(
        labels.orderBy(F.xxhash64("doc_id"), "grade").limit(max_examples)
    )

    texts = docs.select(frames.doc_id().alias("doc_id"), frames.text().alias("text"))
    examples = _build_training_examples(
        texts.join(F.broadcast(sample), "doc_id"), hash_bits
    )
    sizes = examples.select("draw", F.size("columns").alias("size")).orderBy("draw")
    sizes = sizes.limit(max_examples).toArrow()
    sample_hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) <= max_entries
    ]
    in_sample = (
        F.col("draw") <= int(sample_hashes[-1]) if len(sample_hashes) else F.lit(False)
    )
    table = examples.where(in_sample).toArrow()

    # Run feature selection in small batches, so only the relevant entries are ever copied.
    batches = [
        _to_sparse_rows(batch) for batch in table.to_batches(_EXAMPLES_PER_BATCH)
    ]
    grades = table["grade"].to_numpy()
    n_features = 1 << hash_bits
    relevance = _feature_relevance(batches, grades, n_features)
    features = SparseRows.stacked([batch.scaled(relevance) for batch in batches])
    model = ordinal.fit(features, grades, n_features, penalty, iterations)
    return replace(model, weights=model.weights * relevance)


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel,
    at_least: float | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``score``, ``expected_grade``, ``tail_probability`` and ``kept``.

    ``tail_probability`` is ``P(grade >= at_least)``; ``at_least`` defaults to the highest grade.
    A document is kept if that reaches ``min_probability`` and it isn't blank. Null and blank texts
    score 0. A model trained on no data gives null probabilities and keeps all non-blank documents.
    Rows are scored independently, and the model's size is fixed by its hash bits.

    Output columns overwrite input columns of the same name; all others are preserved. Empty input
    yields empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_texts(strings: pa.Array) -> tasks.Columns:
        return _score_block(broadcast_model.value, at_least, strings)

    meets_threshold = F.coalesce(
        F.col("tail_probability") >= min_probability, F.lit(True)
    )
    scored = tasks.add_columns(docs, score_texts, [frames.text()], _SCORE_SCHEMA)
    return scored.withColumn("kept", meets_threshold & frames.text().rlike(r"\S"))


def select_documents(docs: DataFrame, model: OrdinalModel, **options) -> DataFrame:
    """Return the documents that :func:`grade_documents` marks as ``kept``, unchanged."""
    return frames.filter_by_operator(
        docs, lambda df: grade_documents(df, model, **options), F.col("kept")
    )


def hashed_features(texts: Texts, hash_bits: int) -> SparseRows:
    """Extract hashed word, stem, token shape and repetition features for each text.

    Words capture topic and tone, and stems (their first six bytes) generalise to unseen word
    forms. A shape encodes a token's length and the classes of its first and last two characters,
    which detects lists, all-caps text and symbol runs in any vocabulary. A word that ends a 4-gram
    seen earlier in the text counts as a repeat; other words count towards a text length feature.
    Values are fourth roots of relative frequencies, which gives rare words more weight.
    """
    words = Words(texts.lowered(), _WORD_BYTES)
    tokens = Words(texts)
    stems = pc.binary_slice(words.vocabulary, 0, _STEM_BYTES).to_numpy(
        zero_copy_only=False
    )
    stems = stems.astype("S8").view(np.uint64)
    byte_shapes = np.frombuffer(texts.data.tobytes().translate(_BYTE_SHAPES), np.uint8)
    shapes = np.minimum(tokens.ends - tokens.starts, 12)
    for positions in (
        tokens.starts,
        np.maximum(tokens.ends - 2, tokens.starts),
        tokens.ends - 1,
    ):
        shapes = shapes << 8 | byte_shapes[positions]
    doc_word_hashes = arrays.mix64(arrays.row_indices(words.offsets) << 32 | words.ids)
    is_repeat = np.zeros(len(words), np.int64)
    ngram_hashes = pd.Index(
        arrays.rolling_hashes(doc_word_hashes, _REPEAT_WINDOW_WORDS)
    )
    is_repeat[_REPEAT_WINDOW_WORDS - 1 :] = ngram_hashes.duplicated()
    length_buckets = np.log2(words.counts.repeat(words.counts)).astype(np.int64)

    def pack_keys(terms: Words, hashes: np.ndarray) -> np.ndarray:
        columns = (hashes >> np.uint64(64 - hash_bits)).view(np.int64)
        return arrays.row_indices(terms.offsets) << hash_bits | columns

    entry_keys = [
        pack_keys(words, words.vocabulary_hashes()[0][words.ids]),
        pack_keys(words, arrays.mix64(stems)[words.ids]),
        pack_keys(tokens, arrays.mix64(-shapes)),
        pack_keys(
            words, arrays.mix64(np.where(is_repeat, 0, 1 + length_buckets) << 56)
        ),
    ]
    entry_keys, counts = np.unique(np.concatenate(entry_keys), return_counts=True)
    rows = entry_keys >> hash_bits
    values = np.sqrt(
        np.sqrt(counts / (words.counts + tokens.counts)[rows], dtype=np.float32)
    )
    columns = (entry_keys & (1 << hash_bits) - 1).astype(np.int32)
    return SparseRows(columns, values, np.searchsorted(rows, np.arange(len(texts) + 1)))


@frames.stored
def _build_training_examples(rated_texts: DataFrame, hash_bits: int) -> DataFrame:
    """Return the ``grade``, features and sampling hash (``draw``) of each distinct row."""
    featurise = partial(_feature_lists, hash_bits)
    schema = "columns ARRAY<INT>, values ARRAY<FLOAT>"
    examples = tasks.add_columns(
        rated_texts.distinct(), featurise, [F.col("text")], schema
    )
    sample_hash = F.xxhash64("doc_id", "grade", "text").alias("draw")
    return examples.select(sample_hash, "grade", "columns", "values")


def _to_sparse_rows(examples: pa.RecordBatch) -> SparseRows:
    columns, values = (
        examples[name].flatten().to_numpy() for name in ("columns", "values")
    )
    offsets = arrays.lengths_to_offsets(examples["columns"].value_lengths().to_numpy())
    return SparseRows(columns, values, offsets)


def _feature_relevance(
    batches: list[SparseRows], grades: np.ndarray, n_features: int
) -> np.ndarray:
    """Score each feature by how far its z-score against the grades exceeds the threshold.

    Scaling by this drops the many words that only identify single examples, and lets a rare but
    predictive word have a large weight with little regularisation penalty.
    """
    if len(np.unique(grades)) < 2:
        return np.zeros(n_features)
    standardised = (grades - grades.mean()) / grades.std()
    dot_products, sum_squares = np.zeros((2, n_features))
    for batch in batches:
        batch_grades, standardised = np.split(standardised, [len(batch.offsets) - 1])
        dot_products += batch.transposed_times(batch_grades, n_features)
        sum_squares += np.bincount(batch.columns, batch.values**2, n_features)
    z_scores = np.abs(dot_products) / np.maximum(np.sqrt(sum_squares), 1e-9)
    return np.clip(z_scores - _Z_SCORE_THRESHOLD, 0, _MAX_RELEVANCE)


def _byte_shape(byte: int) -> int:
    char = chr(byte)
    if byte > 127 or char.islower():
        return ord("a")
    return ord("A") if char.isupper() else ord("0") if char.isdigit() else byte


_BYTE_SHAPES = bytes(map(_byte_shape, range(256)))


def _feature_lists(hash_bits: int, strings: pa.Array) -> tasks.Columns:
    features = hashed_features(Texts.of(strings), hash_bits)
    return {
        "columns": arrays.to_list_array(features.columns, features.offsets),
        "values": arrays.to_list_array(features.values, features.offsets),
    }


def _score_block(
    model: OrdinalModel, at_least: float | None, strings: pa.Array
) -> tasks.Columns:
    hash_bits = len(model.weights).bit_length() - 1
    scores = hashed_features(Texts.of(strings), hash_bits).times(model.weights)
    if not len(model.grades):
        nulls = pa.nulls(len(scores))
        return {"score": scores, "expected_grade": nulls, "tail_probability": nulls}
    grade_index = np.searchsorted(
        model.grades, model.grades[-1] if at_least is None else at_least
    )
    tail_probabilities = np.pad(model.tails(scores), ((0, 0), (0, 1)))
    return {
        "score": scores,
        "expected_grade": model.expected_grades(scores),
        "tail_probability": tail_probabilities[:, grade_index].copy(),
    }
