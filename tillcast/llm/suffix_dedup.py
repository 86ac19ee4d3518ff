"""Deduplicate byte substrings across documents using a partitioned suffix array.

A window is the first ``length`` bytes of a suffix, and its anchor (minimizer) is the smallest hash
among its substrings of half that length. Equal windows have equal anchors, so partitioning the
suffixes by anchor never misses a match. Adjacent windows usually share an anchor and are shuffled
together as one text fragment.

1. Count anchors across the corpus. A window whose anchor is unique to its document can't be a
   duplicate.
2. Shuffle the remaining fragments into buckets by anchor. Buckets skewed by a frequent anchor are
   repartitioned by window hash.
3. Sort each bucket's suffixes with the difference cover algorithm and compare adjacent prefixes.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm import arrays, fingerprints, frames, tasks
from tillcast.llm.difference_cover import suffix_array
from tillcast.llm.texts import Texts
from tillcast.session import get_parallelism

_FRAGMENT_SCHEMA = (
    "bucket BIGINT, doc_id BIGINT, text_tag INT, start INT, size INT, fragment BINARY, "
    "settled BOOLEAN"
)
_DUPLICATE_SPAN_SCHEMA = "doc_id BIGINT, text_tag INT, start INT, `end` INT"
_RESULT_SCHEMA = f"n_bytes BIGINT, n_removed BIGINT, removed_bytes {frames.SPANS_TYPE}, kept_bytes BINARY"
# Maximum windows per fragment, since a long run of a repeating pattern has a single anchor.
_FRAGMENT_WINDOWS = 256
_BUCKETS_PER_TASK = 16


def remove_repeated_bytes(
    docs: DataFrame, length: int = 50, bucket_bytes: int = 1 << 20, **sizing: int
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs under a smaller ``doc_id``.

    Texts are matched as UTF-8 bytes against the original input. Matches never span document
    boundaries, and duplicates within a single document are kept. Hashes are only used for
    partitioning, so the result is exact. Adds ``n_bytes``, ``n_removed``, ``removed_bytes``
    (maximal spans) and ``kept_bytes``. A removed span may split a multi-byte character; use
    ``make_valid_utf8`` to convert the remaining bytes to text.

    ``bucket_bytes`` is the target text size per suffix array, and ``sizing`` is passed to
    :func:`fingerprints.repeated_positions`.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other.
    Rows with a null id are excluded from matching and keep their bytes.

    Input columns that share a name with an output column are overwritten; all others are
    preserved. Empty input produces empty output.
    """
    duplicates_df = _find_duplicate_spans(
        fingerprints.keyed_texts(docs), length, bucket_bytes, sizing
    )
    joined_df, lookup_col = frames.look_up(docs, duplicates_df, fingerprints.row_keys())
    inputs = [frames.text(), F.col(lookup_col)["spans"]]
    return tasks.add_columns(
        joined_df, _remove_duplicate_spans, inputs, _RESULT_SCHEMA
    ).drop(lookup_col)


@frames.stored
def _find_duplicate_spans(
    texts: DataFrame, length: int, bucket_bytes: int, sizing: dict
) -> DataFrame:
    """Return the duplicate ``spans`` of each affected document. Spans may overlap."""
    windows_per_anchor = (length - _anchor_length(length) + 2) / 2
    shared_anchors_df = fingerprints.repeated_positions(
        texts,
        partial(_anchor_fingerprints, length),
        fingerprints.seen_elsewhere,
        windows_per_anchor,
        **sizing,
    )
    estimated_bytes = frames.total(shared_anchors_df, F.size("positions")) * (
        length + windows_per_anchor
    )
    num_buckets = max(1, math.ceil(estimated_bytes / bucket_bytes))

    candidates_df = texts.join(
        shared_anchors_df.hint("shuffle_hash"), ["doc_id", "text_tag"]
    )
    fragments_df = frames.store(
        tasks.map_blocks(
            candidates_df,
            partial(_extract_fragments, length, num_buckets),
            _FRAGMENT_SCHEMA,
        )
    )
    balanced_df, num_buckets = _split_skewed_buckets(
        fragments_df, length, num_buckets, 2 * bucket_bytes
    )
    # Scale the partition count with the corpus to bound task size, regardless of session settings.
    num_partitions = max(
        math.ceil(num_buckets / _BUCKETS_PER_TASK), get_parallelism(texts.sparkSession)
    )
    balanced_df = balanced_df.repartition(min(num_partitions, num_buckets), "bucket")
    duplicates_df = tasks.map_groups(
        balanced_df,
        ["bucket"],
        partial(_find_bucket_duplicates, length),
        _DUPLICATE_SPAN_SCHEMA,
    )
    return duplicates_df.groupBy("doc_id", "text_tag").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )


def _split_skewed_buckets(
    fragments_df: DataFrame, length: int, buckets: int, max_bytes: int
) -> tuple[DataFrame, int]:
    """Redistribute buckets larger than ``max_bytes`` into new buckets by full-window hash.

    Returns the fragments and the new number of buckets.
    """
    is_unresolved = ~F.col("settled")
    bucket_sizes_df = (
        fragments_df.where(is_unresolved)
        .groupBy("bucket")
        .agg(
            F.sum("size").alias("bytes"),
            F.sum(F.col("size") - length + 1).alias("windows"),
        )
    )
    skewed_df = frames.store(bucket_sizes_df.where(F.col("bytes") > max_bytes))
    num_windows = frames.total(skewed_df, F.col("windows"))
    if not num_windows:
        return fragments_df, buckets
    extra_buckets = math.ceil(2 * num_windows * length / max_bytes)
    split_df = tasks.map_blocks(
        fragments_df.join(skewed_df, "bucket", "left_semi").drop("bucket"),
        partial(_split_windows, length, range(buckets, buckets + extra_buckets)),
        _FRAGMENT_SCHEMA,
        tasks.BLOCK_BYTES // 8,
    )
    unskewed_df = fragments_df.join(skewed_df, "bucket", "left_anti")
    return unskewed_df.unionByName(frames.store(split_df)), buckets + extra_buckets


def _anchor_length(length: int) -> int:
    return (length + 1) // 2


class _AnchorRuns(NamedTuple):
    """Runs of ``windows`` consecutive windows sharing an ``anchor``, at block offset ``start``."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def _find_anchor_runs(length: int, texts: Texts) -> _AnchorRuns:
    width = _anchor_length(length)
    anchors = arrays.mix64(arrays.rolling_hashes(texts.data, width))
    while width < length:
        step = min(width - _anchor_length(length) + 1, length - width)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        width += step

    last_starts = texts.offsets[1:] - length
    is_run_start = np.ones(len(anchors), bool)
    is_run_start[1:] = anchors[1:] != anchors[:-1]
    is_run_start[texts.offsets[:-1][texts.lengths >= length]] = True
    starts = np.flatnonzero(is_run_start)
    ends = np.append(starts[1:], len(anchors))[: len(starts)]
    rows = arrays.row_indices_at(starts, texts.offsets)
    window_counts = np.minimum(ends, last_starts[rows] + 1) - starts
    has_windows = window_counts > 0
    return _AnchorRuns(
        rows[has_windows],
        starts[has_windows],
        window_counts[has_windows],
        anchors[starts[has_windows]],
    )


def _anchor_fingerprints(length: int, texts: Texts) -> fingerprints.Fingerprints:
    rows, starts, _, anchors = _find_anchor_runs(length, texts)
    return fingerprints.Fingerprints(
        rows, starts - texts.offsets[rows], anchors, anchors
    )


def _extract_fragments(
    length: int,
    buckets: int,
    doc_ids: pa.Array,
    tags: pa.Array,
    strings: pa.Array,
    shared: pa.Array,
) -> Iterator[tasks.Columns]:
    texts = Texts.of(strings)
    anchor_runs = _find_anchor_runs(length, texts)
    positions, rows = arrays.flatten_list_array(shared)
    is_shared = np.zeros(len(texts.data), bool)
    is_shared[texts.offsets[rows] + positions.to_numpy()] = True
    rows, starts, window_counts, anchors = (
        values[is_shared[anchor_runs.start]] for values in anchor_runs
    )

    fragment_counts = -(-window_counts // _FRAGMENT_WINDOWS)
    offsets_in_run = (
        arrays.concat_ranges(np.zeros_like(fragment_counts), fragment_counts)
        * _FRAGMENT_WINDOWS
    )
    rows = rows.repeat(fragment_counts)
    starts = starts.repeat(fragment_counts) + offsets_in_run
    sizes = (
        np.minimum(
            window_counts.repeat(fragment_counts) - offsets_in_run, _FRAGMENT_WINDOWS
        )
        + length
        - 1
    )
    docs = doc_ids.to_numpy()[rows]
    tags = tags.to_numpy()[rows]
    partition_keys = anchors.repeat(fragment_counts)
    for batch in arrays.batch_slices(sizes, tasks.BLOCK_BYTES):
        fragments = texts.cut(starts[batch], sizes[batch])
        offsets_in_doc = starts[batch] - texts.offsets[rows[batch]]
        yield _address(
            fragments,
            partition_keys[batch],
            range(buckets),
            docs[batch],
            tags[batch],
            offsets_in_doc,
        )


def _split_windows(
    length: int,
    buckets: range,
    doc_ids: pa.Array,
    tags: pa.Array,
    places: pa.Array,
    sizes: pa.Array,
    strings: pa.Array,
    settled: pa.Array,
) -> Iterator[tasks.Columns]:
    columns = {"doc_id": doc_ids, "text_tag": tags, "start": places, "size": sizes}
    columns |= {"fragment": strings, "settled": settled}
    columns["bucket"] = pa.array(_assign_buckets(doc_ids.to_numpy(), buckets))
    yield {name: values.filter(settled) for name, values in columns.items()}

    texts = Texts.of(strings)
    starts = arrays.window_starts(texts.offsets, length)
    rows = arrays.row_indices_at(starts, texts.offsets)
    yield _address(
        texts.cut(starts, np.full(len(starts), length)),
        arrays.rolling_hashes(texts.data, length)[starts],
        buckets,
        doc_ids.to_numpy()[rows],
        tags.to_numpy()[rows],
        places.to_numpy()[rows] + starts - texts.offsets[rows],
    )


def _address(
    fragments: Texts,
    partition_keys: np.ndarray,
    buckets: range,
    docs: np.ndarray,
    tags: np.ndarray,
    places: np.ndarray,
) -> tasks.Columns:
    """Assign fragments to buckets and build the rows to shuffle.

    A fragment identical to an earlier document's fragment in the same block is a known duplicate
    and is marked ``settled``. Its bytes are dropped and it is bucketed by document id, so that
    frequent fragments don't cause skew.
    """
    strings = fragments.to_arrow()
    _, inverse_indices, min_doc_ids = _deduplicate_strings(strings, docs)
    is_duplicate = docs > min_doc_ids[inverse_indices]
    return {
        "bucket": np.where(
            is_duplicate,
            _assign_buckets(docs, buckets),
            _assign_buckets(partition_keys, buckets),
        ),
        "doc_id": docs,
        "text_tag": tags,
        "start": places,
        "size": fragments.lengths,
        "fragment": strings.take(pa.array(np.arange(len(docs)), mask=is_duplicate)),
        "settled": is_duplicate,
    }


def _assign_buckets(partition_keys: np.ndarray, buckets: range) -> np.ndarray:
    return buckets.start + (
        arrays.mix64(partition_keys) % np.uint64(len(buckets))
    ).astype(np.int64)


def _deduplicate_strings(
    strings: pa.Array, docs: np.ndarray
) -> tuple[Texts, np.ndarray, np.ndarray]:
    """Return the distinct strings, each row's index into them, and each string's minimum doc id."""
    dict_encoded = strings.dictionary_encode()
    inverse_indices = dict_encoded.indices.to_numpy()
    min_doc_ids = np.full(len(dict_encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, inverse_indices, docs)
    return Texts.of(dict_encoded.dictionary), inverse_indices, min_doc_ids


def _find_bucket_duplicates(
    length: int,
    doc_ids: pa.Array,
    tags: pa.Array,
    places: pa.Array,
    sizes: pa.Array,
    strings: pa.Array,
    settled: pa.Array,
) -> tasks.Columns:
    docs = doc_ids.to_numpy()
    distinct, inverse_indices, min_doc_ids = _deduplicate_strings(
        strings.fill_null(b""), docs
    )
    earliest_doc_ids = _earliest_documents(length, distinct, min_doc_ids)

    window_counts = np.maximum(distinct.lengths - length + 1, 0)[inverse_indices]
    is_duplicate = earliest_doc_ids[
        arrays.concat_ranges(distinct.offsets[inverse_indices], window_counts)
    ] < docs.repeat(window_counts)
    offsets = arrays.lengths_to_offsets(window_counts)
    starts, ends = arrays.find_runs(is_duplicate, offsets)
    rows = arrays.row_indices_at(starts, offsets)

    known_duplicate_rows = np.flatnonzero(settled.to_numpy(zero_copy_only=False))
    starts = np.concatenate(
        [starts - offsets[rows], np.zeros_like(known_duplicate_rows)]
    )
    ends = np.concatenate(
        [ends - offsets[rows] + length - 1, sizes.to_numpy()[known_duplicate_rows]]
    )
    rows = np.concatenate([rows, known_duplicate_rows])
    offsets_in_doc = places.to_numpy()[rows]
    return {
        "doc_id": docs[rows],
        "text_tag": tags.take(rows),
        "start": starts + offsets_in_doc,
        "end": ends + offsets_in_doc,
    }


def _earliest_documents(
    length: int, fragments: Texts, min_doc_ids: np.ndarray
) -> np.ndarray:
    """Return the minimum doc id that contains the window at each position of ``fragments``."""
    earliest_doc_ids = np.zeros(len(fragments.data), np.int64)
    is_window_start = np.zeros(len(fragments.data), bool)
    is_window_start[arrays.window_starts(fragments.offsets, length)] = True
    if not is_window_start.any():
        return earliest_doc_ids

    suffixes = suffix_array(fragments.data)
    suffixes = suffixes.compress(is_window_start[suffixes])
    prefixes = sliding_window_view(fragments.data, length).view(f"V{length}")[
        suffixes, 0
    ]
    group_starts = np.flatnonzero(np.append(True, prefixes[1:] != prefixes[:-1]))
    doc_ids = min_doc_ids.repeat(fragments.lengths)[suffixes]
    earliest_doc_ids[suffixes] = np.minimum.reduceat(doc_ids, group_starts).repeat(
        np.diff(group_starts, append=len(doc_ids))
    )
    return earliest_doc_ids


def _remove_duplicate_spans(strings: pa.Array, repeats: pa.Array) -> tasks.Columns:
    texts = Texts.of(strings)
    removed_byte_mask = arrays.spans_to_mask(
        len(texts.data), *arrays.flatten_span_array(repeats, texts.offsets)
    )
    deduplicated = texts.without(removed_byte_mask)
    return {
        "n_bytes": texts.lengths,
        "n_removed": texts.lengths - deduplicated.lengths,
        "removed_bytes": arrays.to_span_array(
            *arrays.find_runs(removed_byte_mask, texts.offsets), texts.offsets
        ),
        "kept_bytes": deduplicated.to_arrow(),
    }
