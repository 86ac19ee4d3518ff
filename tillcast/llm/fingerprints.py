"""Compare fingerprints of text positions across a whole corpus.

There are about as many fingerprints as words, so one Spark row per fingerprint would be several
times larger than the text. Instead, each row packs a block's entries for one bucket range into arrays.

The comparison is a tree aggregation. Each group, from a block of texts up to a whole bucket,
resolves the duplicates among its own documents and forwards each key only for its first document.
This limits a group's fan-in to roughly ``fan_out``, even for heavily skewed keys.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm import arrays, frames, tasks
from tillcast.llm.texts import Texts

BUCKET_ENTRIES = 1 << 20
# Maximum number of rows a group is split into. More buckets than this add a level to the tree.
FAN_OUT = 1024

_BUCKETS_PER_TASK = 2
_BUCKET_SCHEMA = (
    "bucket_range INT, origin BIGINT, keys ARRAY<BIGINT>, doc_ids ARRAY<BIGINT>, "
    "text_tags ARRAY<INT>, positions ARRAY<INT>, buckets ARRAY<INT>, settled ARRAY<BOOLEAN>"
)
_POSITIONS_SCHEMA = "doc_id BIGINT, text_tag INT, positions ARRAY<INT>"


class Fingerprints(NamedTuple):
    """Fingerprinted positions in a block. Equal content must have an equal ``key`` and ``route``."""

    row: np.ndarray
    position: np.ndarray
    key: np.ndarray
    route: np.ndarray


# Predicate that selects entries to report, given each doc ID and the min and max doc ID for its key.
Rule = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def seen_earlier(doc: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    return doc > first


def seen_elsewhere(doc: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    return first < last


def row_keys() -> dict[str, Column]:
    """Return the composite row key: the doc ID, plus a hash to distinguish texts that share an ID."""
    return {"doc_id": frames.doc_id(), "text_tag": F.hash(frames.text())}


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_tag`` and ``text`` for documents with a non-null ID."""
    keys = (key.alias(name) for name, key in row_keys().items())
    return docs.select(*keys, frames.text().alias("text")).where(
        F.col("doc_id").isNotNull()
    )


@frames.stored
def repeated_positions(
    texts: DataFrame,
    fingerprint: Callable[[Texts], Fingerprints],
    rule: Rule,
    bytes_per_entry: float,
    bucket_entries: int = BUCKET_ENTRIES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return the row keys and the ``positions`` matching ``rule`` for :func:`keyed_texts` rows.

    ``positions`` may contain duplicates. ``bytes_per_entry`` is the expected text size per
    fingerprint and is only used to size the buckets. A block's output depends on which texts it
    contains, so ``texts`` is materialized first unless task retries always read the same blocks.
    """
    texts = frames.ensure_deterministic(texts)
    estimated_entries = frames.total(texts, F.octet_length("text")) / bytes_per_entry
    buckets = max(1, math.ceil(estimated_entries / bucket_entries))
    widths = [1]
    while widths[0] * fan_out < buckets:
        widths.insert(0, widths[0] * fan_out)

    def tree_aggregate(rows: DataFrame, step: Callable, schema: str) -> DataFrame:
        for width, next_width in pairwise(widths):
            combine = partial(_combine, rule, buckets, next_width)
            rows = _per_group(rows, buckets, width, combine, _BUCKET_SCHEMA)
        return _per_group(rows, buckets, 1, step, schema)

    map_block = partial(_fingerprint_block, fingerprint, rule, buckets, widths[0])
    entries_df = tasks.map_blocks(texts, map_block, _BUCKET_SCHEMA)
    duplicates_df = tree_aggregate(
        entries_df, partial(_finalize_bucket, rule, buckets, widths[0]), _BUCKET_SCHEMA
    )
    return tree_aggregate(duplicates_df, _group_by_document, _POSITIONS_SCHEMA)


class _Entries(NamedTuple):
    """Fingerprints with their documents. ``settled`` entries are known duplicates and need no key."""

    keys: np.ndarray
    doc_ids: np.ndarray
    text_tags: np.ndarray
    positions: np.ndarray
    buckets: np.ndarray
    settled: np.ndarray

    def take(self, indexer: np.ndarray) -> "_Entries":
        return _Entries(*(column[indexer] for column in self))

    def union(self, *others: "_Entries") -> "_Entries":
        return _Entries(*map(np.concatenate, zip(self, *others)))

    def as_rows(self, width: int, origin: int) -> tasks.Columns:
        """Pack the entries into one row per range of ``width`` buckets."""
        group_ids, ranges = pd.factorize(self.buckets // width)
        order = np.argsort(
            group_ids.astype(np.min_scalar_type(len(ranges))), kind="stable"
        )
        offsets = arrays.lengths_to_offsets(
            np.bincount(group_ids, minlength=len(ranges))
        )
        list_columns = (
            arrays.to_list_array(column, offsets) for column in self.take(order)
        )
        routing_columns = {
            "bucket_range": ranges,
            "origin": np.full(len(ranges), origin),
        }
        return routing_columns | dict(zip(self._fields, list_columns))


def _per_group(
    rows: DataFrame, buckets: int, width: int, step: Callable, schema: str
) -> DataFrame:
    """Salt each range of ``width`` buckets into ``width`` groups by origin, and apply ``step``.

    ``step`` receives a group's ID and entries. The ID retains the salt, so using it as the next
    origin routes the rows of ``fan_out`` groups to each group in the next level.
    """

    def process_group(group_ids: pa.Array, *list_columns: pa.Array) -> tasks.Columns:
        columns = (
            column.flatten().to_numpy(zero_copy_only=False) for column in list_columns
        )
        return step(group_ids[0].as_py(), _Entries(*columns))

    group_id = (F.col("bucket_range") * width + F.pmod("origin", F.lit(width))).cast(
        "int"
    )
    rows = rows.select(
        group_id.alias("group"), group_id.alias("number"), *_Entries._fields
    )
    rows = rows.repartitionById(math.ceil(buckets / _BUCKETS_PER_TASK), "group")
    return tasks.map_groups(rows, ["group"], process_group, schema)


def _fingerprint_block(
    fingerprint: Callable[[Texts], Fingerprints],
    rule: Rule,
    buckets: int,
    width: int,
    doc_ids: pa.Array,
    tags: pa.Array,
    strings: pa.Array,
) -> Iterator[tasks.Columns]:
    fingerprints = fingerprint(Texts.of(strings))
    doc_ids = doc_ids.to_numpy()
    tags = tags.to_numpy()
    entries = _Entries(
        keys=fingerprints.key.view(np.int64),
        doc_ids=doc_ids[fingerprints.row],
        text_tags=tags[fingerprints.row],
        positions=fingerprints.position.astype(np.int32),
        buckets=_hash_bucket(fingerprints.route, buckets),
        settled=np.zeros(len(fingerprints.key), bool),
    )
    origin = int(_hash_bucket(doc_ids[:1] ^ tags[:1], width)[0])
    yield _combine(rule, buckets, width, origin, entries)


def _combine(
    rule: Rule, buckets: int, width: int, group: int, entries: _Entries
) -> tasks.Columns:
    first_doc_entries, duplicates = _resolve_duplicates(rule, buckets, entries)
    return first_doc_entries.union(duplicates).as_rows(width, group)


def _finalize_bucket(
    rule: Rule, buckets: int, width: int, group: int, entries: _Entries
) -> tasks.Columns:
    """Emit only the duplicates, since a bucket's keys are fully aggregated at this level."""
    _, duplicates = _resolve_duplicates(rule, buckets, entries)
    return duplicates.as_rows(width, group)


def _resolve_duplicates(
    rule: Rule, buckets: int, entries: _Entries
) -> tuple[_Entries, _Entries]:
    """Return the entries of each key's first document, and the duplicates rebucketed by doc ID."""
    pending = entries.take(~entries.settled)
    first, last = _min_max_doc_per_key(pending.keys, pending.doc_ids)
    matches = pending.take(rule(pending.doc_ids, first, last))
    duplicates = matches._replace(
        keys=np.zeros_like(matches.keys),
        buckets=_hash_bucket(matches.doc_ids, buckets),
        settled=np.ones_like(matches.settled),
    )
    return pending.take(pending.doc_ids == first), duplicates.union(
        entries.take(entries.settled)
    )


def _hash_bucket(values: np.ndarray, buckets: int) -> np.ndarray:
    return (arrays.mix64(values) % np.uint64(buckets)).astype(np.int32)


def _group_by_document(_: int, entries: _Entries) -> tasks.Columns:
    order = np.lexsort((entries.text_tags, entries.doc_ids))
    doc_ids = entries.doc_ids[order]
    tags = entries.text_tags[order]
    is_group_start = np.ones(len(doc_ids), bool)
    is_group_start[1:] = (doc_ids[1:] != doc_ids[:-1]) | (tags[1:] != tags[:-1])
    positions = arrays.to_list_array(
        entries.positions[order],
        np.append(np.flatnonzero(is_group_start), len(doc_ids)),
    )
    return {
        "doc_id": doc_ids[is_group_start],
        "text_tag": tags[is_group_start],
        "positions": positions,
    }


def _min_max_doc_per_key(
    keys: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each entry, return the minimum and maximum doc ID among entries with the same key."""
    group_ids, unique_keys = pd.factorize(keys)
    min_ids, max_ids = np.empty((2, len(unique_keys)), np.int64)
    min_ids[group_ids] = max_ids[group_ids] = doc_ids
    np.minimum.at(min_ids, group_ids, doc_ids)
    np.maximum.at(max_ids, group_ids, doc_ids)
    return min_ids[group_ids], max_ids[group_ids]
