"""Deduplicate passages across documents using Rabin-Karp hashes of sliding word windows."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm import arrays, fingerprints, frames, tasks
from tillcast.llm.texts import Texts, Words

_BYTES_PER_WORD = 6
_RESULT_SCHEMA = f"n_words BIGINT, n_removed BIGINT, removed_words {frames.SPANS_TYPE}, kept_text STRING"


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, **sizing: int
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalisation. All windows are matched
    against the original input, and duplicates within a single document are kept. Adds ``n_words``,
    ``n_removed``, ``removed_words`` (maximal spans, as word offsets) and ``kept_text``, which
    preserves the original whitespace outside the removed spans.

    Each window gets two hashes: one assigns it to a bucket of about a million windows, and the
    other is compared within that bucket. The false positive probability per window is therefore
    below 1e-13 at any corpus size. ``sizing`` is passed to :func:`fingerprints.repeated_positions`.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other.
    Rows with a null id are excluded from matching and keep their text.

    Input columns that share a name with an output column are overwritten; all others are
    preserved. Empty input produces empty output.
    """
    duplicates_df = fingerprints.repeated_positions(
        fingerprints.keyed_texts(docs),
        partial(_hash_windows, window),
        fingerprints.seen_earlier,
        _BYTES_PER_WORD,
        **sizing,
    )
    joined_df, lookup_col = frames.look_up(docs, duplicates_df, fingerprints.row_keys())
    inputs = [frames.text(), F.col(lookup_col)["positions"]]
    return tasks.add_columns(
        joined_df, partial(_remove_duplicate_spans, window), inputs, _RESULT_SCHEMA
    ).drop(lookup_col)


def _hash_windows(window: int, texts: Texts) -> fingerprints.Fingerprints:
    words = Words(texts)
    starts = arrays.window_starts(words.offsets, window)
    rows = arrays.row_indices(words.offsets)[starts]
    match_hashes, partition_hashes = (
        arrays.rolling_hashes(hashes[words.ids], window)[starts]
        for hashes in words.vocabulary_hashes()
    )
    return fingerprints.Fingerprints(
        rows, starts - words.offsets[rows], match_hashes, partition_hashes
    )


def _remove_duplicate_spans(
    window: int, strings: pa.Array, repeats: pa.Array
) -> tasks.Columns:
    texts = Texts.of(strings)
    words = Words(texts)
    positions, rows = arrays.flatten_list_array(repeats)
    starts = words.offsets[rows] + positions.to_numpy()
    removed_word_mask = arrays.spans_to_mask(len(words), starts, starts + window)
    starts, ends = arrays.find_runs(removed_word_mask, words.offsets)

    # Also remove each span's trailing whitespace, up to the next word or the end of the text.
    text_ends = texts.offsets[arrays.row_indices_at(starts, words.offsets) + 1]
    next_word_starts = np.append(words.starts, len(texts.data))[ends]
    removed_byte_mask = arrays.spans_to_mask(
        len(texts.data), words.starts[starts], np.minimum(next_word_starts, text_ends)
    )
    return {
        "n_words": words.counts,
        "n_removed": arrays.count_per_row(removed_word_mask, words.offsets),
        "removed_words": arrays.to_span_array(starts, ends, words.offsets),
        "kept_text": texts.without(removed_byte_mask).to_arrow(),
    }
