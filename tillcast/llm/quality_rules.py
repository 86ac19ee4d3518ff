"""Quality rules with adaptive thresholds, learnt per language and source.

A first pass sketches the distribution of every signal per language and source. The limits are
interquartile range (IQR) fences, so unlike a fixed percentile cutoff they drop nothing from a
group without outliers. A second pass joins the limits to the documents. No text is shuffled.
"""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm import arrays, frames, quantile_sketch, tasks
from tillcast.llm.texts import UTF8_CONTINUATION, Texts, Words, byte_class

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

_SYMBOLS = byte_class(b"#*$%&|<>")
_CAPITALS = byte_class(string.ascii_uppercase.encode())
_PUNCTUATION = byte_class(string.punctuation.encode())
_NOT_NEWLINE = byte_class(b"\n", negate=True)
_COUNTS_SCHEMA = ", ".join(
    f"{name} BIGINT"
    for name in (
        "n_words word_chars n_symbols n_dup_lines n_repeat_words n_lines n_capitals n_punctuation"
    ).split()
)
_GROUP_KEYS = ("lang", "source")
# Each group's limits take about 400 bytes, so this caps the broadcast at about 20 MB.
_BROADCAST_GROUPS = 50_000


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two counts. ``least_spread`` is the lower bound on any group's spread."""

    name: str
    count: str
    per: str
    least_spread: float
    has_lower_limit: bool = False

    @property
    def value(self) -> Column:
        return F.try_divide(self.count, self.per)


QUALITY_SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.75, has_lower_limit=True),
    QualitySignal("symbols_per_word", "n_symbols", "n_words", 0.03),
    QualitySignal("capital_share", "n_capitals", "word_chars", 0.04),
    QualitySignal("punctuation_share", "n_punctuation", "word_chars", 0.03),
    QualitySignal("duplicate_line_share", "n_dup_lines", "n_lines", 0.1),
)


def add_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the counts used by the rules, and ``base_failed``. All counts are 0 for a null text.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, and ``n_symbols``
    those in ``#*$%&|<>``. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that
    duplicate an earlier line. ``n_repeat_words`` counts words in a 5-gram that occurs more than
    once in the text. ``base_failed`` flags texts that are unusable in any group: fewer than ten
    words, or more than 20% repeated words.
    """
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    with_counts = tasks.add_columns(docs, _count, [frames.text()], _COUNTS_SCHEMA)
    return with_counts.withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)


@frames.stored
def sketch_signals(docs: DataFrame) -> DataFrame:
    """Sketch each ``signal`` per ``lang`` and ``source`` over documents passing the base rules."""
    values = {signal.name: signal.value for signal in QUALITY_SIGNALS} | {
        "n_words": F.col("n_words") * 1.0
    }
    pairs = (
        F.struct(F.lit(name).alias("signal"), v.alias("value"))
        for name, v in values.items()
    )
    metrics = add_quality_metrics(docs).where(~F.col("base_failed"))
    metrics = metrics.select(
        *(_label(docs, name) for name in _GROUP_KEYS), F.inline(F.array(*pairs))
    )
    return quantile_sketch.build_sketches(
        metrics, [*_GROUP_KEYS, "signal"], F.col("value")
    )


@frames.stored
def learn_limits(sketches: DataFrame, min_docs: int = 50) -> DataFrame:
    """Compute the ``quartiles`` of each signal per ``lang`` and ``source``.

    A group with fewer than ``min_docs`` documents falls back to its language's merged sketches, or
    to the whole corpus's if the language is also too small. ``sketches`` may be a union from
    several corpora.
    """
    has_min_docs = F.col("quartiles.n_words.n") >= min_docs
    by_source = _quartiles(sketches, _GROUP_KEYS)
    by_lang = _quartiles(sketches, ["lang"]).where(has_min_docs)
    corpus_json = _quartiles(sketches, []).select(F.to_json("quartiles")).first()[0]

    joined, lookup_col = frames.look_up(by_source, by_lang, {"lang": F.col("lang")})
    fallback = F.from_json(F.lit(corpus_json), by_source.schema["quartiles"].dataType)
    group_stats = F.when(has_min_docs, F.col("quartiles"))
    lang_stats = F.col(lookup_col)["quartiles"]
    return joined.select(
        *_GROUP_KEYS, F.coalesce(group_stats, lang_stats, fallback).alias("quartiles")
    )


def apply_rules(
    docs: DataFrame, limits: DataFrame | None = None, fence: float = 3
) -> DataFrame:
    """Add the :func:`add_quality_metrics` columns, ``broken_rules`` (rule names) and ``kept``.

    A rule is violated if its signal is more than ``fence`` interquartile ranges beyond the group's
    quartiles. For texts shorter than the group's median the range widens like a standard error.
    ``limits`` come from :func:`learn_limits`, and are learnt from ``docs`` by default.

    A null or missing ``lang`` or ``source`` forms its own group. If a document's group has no
    limits, only the base rules apply. Null and empty texts fail those. Duplicate rows each count
    in the sketches, and get identical results.

    Output columns overwrite input columns of the same name; all others are preserved. Empty input
    yields empty output.
    """
    if limits is None:
        limits = learn_limits(sketch_signals(docs))
    # Replace potentially long labels with a digest, so the row count bounds the table size.
    lookup = limits.withColumn("group", _group_digest(F.col)).drop(*_GROUP_KEYS)
    strategy = "broadcast" if limits.count() <= _BROADCAST_GROUPS else "shuffle_hash"
    join_key = _group_digest(lambda name: _label(docs, name))
    joined, lookup_col = frames.look_up(
        add_quality_metrics(docs), lookup, {"group": join_key}, strategy
    )

    quartiles = F.col(lookup_col)["quartiles"]
    iqr_scale = F.greatest(
        F.lit(1), F.sqrt(F.try_divide(quartiles["n_words"]["median"], "n_words"))
    )
    violations = []
    for signal in QUALITY_SIGNALS:
        q1, q3 = (quartiles[signal.name][field] for field in ("low", "high"))
        margin = fence * F.greatest((q3 - q1) * iqr_scale, F.lit(signal.least_spread))
        is_outlier = signal.value > q3 + margin
        if signal.has_lower_limit:
            is_outlier |= signal.value < q1 - margin
        violations.append(F.when(is_outlier, signal.name))
    checked = joined.withColumn(
        "broken_rules", F.array_compact(F.array(*violations))
    ).drop(lookup_col)
    return checked.withColumn(
        "kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)
    )


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the documents that :func:`apply_rules` marks as ``kept``, unchanged."""
    return frames.filter_by_operator(
        docs, lambda df: apply_rules(df, **options), F.col("kept")
    )


def _label(docs: DataFrame, name: str) -> Column:
    return (
        (F.col(name) if name in docs.columns else F.lit(None))
        .cast("string")
        .alias(name)
    )


def _group_digest(get_label: Callable[[str], Column]) -> Column:
    return F.md5(F.to_json(F.array(*map(get_label, _GROUP_KEYS))))


def _quartiles(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one struct per group of ``keys`` with the count and quartiles of each signal."""
    levels = {"low": 0.25, "median": 0.5, "high": 0.75}
    sketch_keys = [*keys, "signal"]
    summary = quantile_sketch.quantiles(
        quantile_sketch.merge(sketches, sketch_keys), sketch_keys, levels
    )
    names = [*(signal.name for signal in QUALITY_SIGNALS), "n_words"]
    stats = F.struct("n", *levels)
    fields = (
        F.max(F.when(F.col("signal") == name, stats)).alias(name) for name in names
    )
    return summary.groupBy(*keys).agg(F.struct(*fields).alias("quartiles"))


def _count(strings: pa.Array) -> tasks.Columns:
    texts = Texts.of(strings)
    words = Words(texts)
    word_bytes = np.diff(
        arrays.lengths_to_offsets(words.ends - words.starts)[words.offsets]
    )

    lines = Words(texts, _NOT_NEWLINE)
    has_word = words.starts.searchsorted(lines.ends) > words.starts.searchsorted(
        lines.starts
    )
    is_duplicate = pd.Index(
        arrays.row_indices(lines.offsets) << 32 | lines.ids
    ).duplicated()

    starts = arrays.window_starts(words.offsets, REPEAT_WINDOW)
    doc_word_hashes = arrays.mix64(arrays.row_indices(words.offsets) << 32 | words.ids)
    ngram_hashes = arrays.rolling_hashes(doc_word_hashes, REPEAT_WINDOW)[starts]
    starts = starts[pd.Index(ngram_hashes).duplicated(keep=False)]
    is_repeat = arrays.spans_to_mask(len(words), starts, starts + REPEAT_WINDOW)
    return {
        "n_words": words.counts,
        "word_chars": word_bytes - texts.count(UTF8_CONTINUATION),
        "n_symbols": texts.count(_SYMBOLS),
        "n_dup_lines": arrays.count_per_row(has_word & is_duplicate, lines.offsets),
        "n_repeat_words": arrays.count_per_row(is_repeat, words.offsets),
        "n_lines": arrays.count_per_row(has_word, lines.offsets),
        "n_capitals": texts.count(_CAPITALS),
        "n_punctuation": texts.count(_PUNCTUATION),
    }
