"""Prefix-free parsing: represent a corpus as a dictionary of distinct chunks and their frequencies.

A chunk begins wherever a window of words hashes to a trigger value, and runs to the end of the
next such window. Boundaries are content-defined, so a passage is split the same way wherever it
occurs, and all its copies deduplicate to the same few dictionary rows.

Adjacent chunks overlap by one window. Each chunk *owns* the words before that overlap, so every
word is owned by exactly one chunk, which also contains the ``window`` words that follow it.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm import arrays, frames, tasks
from tillcast.llm.texts import Texts, Words, byte_class

UNKNOWN_LANG = "und"

# Delimiters that end a text segment, and whitespace that separates words within a segment.
_SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
_BLANKS = b" \t"

WORD_BYTES = byte_class(_SEGMENT_DELIMITERS + _BLANKS, negate=True)
_SEGMENT_DELIMITER_BYTES = byte_class(_SEGMENT_DELIMITERS)

# Each word in a chunk is followed by a separator: a full stop if it ends a segment, else a space.
SPACE, FULL_STOP = b" ."


@frames.stored
def parse(docs: DataFrame, window: int, spacing: int) -> DataFrame:
    """Build the chunk dictionary of ``docs``: ``lang``, ``chunk``, ``owns`` and ``frequency``.

    Chunks are ASCII-lowercased. ``owns`` is the number of owned words, ``spacing`` on average.
    """
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None)
    texts = docs.select(
        F.coalesce(lang, F.lit(UNKNOWN_LANG)).alias("lang"),
        F.concat(frames.text(), F.lit(".")).cast("binary").alias("text"),
    )
    chunk_fn = partial(_split_into_chunks, window=window, spacing=spacing)
    chunks = tasks.map_blocks(texts, chunk_fn, "lang STRING, chunk BINARY, owns INT")
    return chunks.groupBy("lang", "chunk", "owns").agg(F.count("*").alias("frequency"))


def _split_into_chunks(
    langs: pa.Array, strings: pa.Array, window: int, spacing: int
) -> Iterator[tasks.Columns]:
    texts = Texts.of(strings).lowered()
    words = Words(texts, WORD_BYTES)
    if not len(words):
        return
    window_starts = arrays.window_starts(words.offsets, window)
    hashes = arrays.rolling_hashes(words.vocabulary_hashes()[0][words.ids], window)
    triggers = window_starts[
        arrays.mix64(hashes[window_starts]) % np.uint64(spacing) == 0
    ]

    starts = np.union1d(triggers, words.offsets[:-1][words.counts > 0])
    owned_counts = np.diff(starts, append=len(words))
    row_indices = arrays.row_indices_at(starts, words.offsets)
    ends = np.minimum(starts + owned_counts + window, words.offsets[row_indices + 1])

    tokens = _with_separators(texts, words)
    chunks = tokens.cut(
        tokens.offsets[starts], tokens.offsets[ends] - tokens.offsets[starts]
    )
    yield {
        "lang": langs.take(row_indices),
        "chunk": chunks.to_arrow(),
        "owns": owned_counts,
    }


def _with_separators(texts: Texts, words: Words) -> Texts:
    """Return each word with its trailing delimiters normalised to a single separator."""
    data = texts.data.copy()
    data[words.ends] = SPACE
    words_before = np.searchsorted(
        words.starts, np.flatnonzero(texts.matches(_SEGMENT_DELIMITER_BYTES))
    )
    data[words.ends[words_before[words_before > 0] - 1]] = FULL_STOP
    keep_mask = texts.matches(WORD_BYTES).copy()
    keep_mask[words.ends] = True
    return Texts(
        data[keep_mask], arrays.lengths_to_offsets(words.ends - words.starts + 1)
    )
