"""Compute exact counts of a corpus's frequent phrases from the chunks of its prefix-free parse.

Phrases are weighted by chunk frequency, so repeated text is read once. Only the chunk that owns a
phrase's first word counts it, so overlaps are not double-counted. Each block of chunks
pre-aggregates its phrases, and tasks shuffle them in batches by hash bucket. The bucket count
scales with the corpus and buckets are aggregated incrementally, so memory is bounded despite skew.

Each pass counts two phrase lengths. A phrase can only be frequent if all its subphrases are, so a
Bloom filter of frequent subphrases prunes most other candidates before the shuffle. The filter's
size is capped. As it saturates, the false positive rate rises but the counts remain exact.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillcast.llm import arrays, frames, prefix_free, tasks
from tillcast.llm.prefix_free import FULL_STOP, WORD_BYTES
from tillcast.llm.texts import Texts, Words
from tillcast.session import get_parallelism

# 16 MB, enough to reject 90% of rare phrases with up to 14 million frequent phrases.
MAX_FILTER_BITS = 1 << 27
_FILTER_BITS_PER_PHRASE = 64
_WORDS_PER_BUCKET = 1 << 20
_PACK_BATCH_SIZE = 1 << 20


def parse_corpus(docs: DataFrame, max_words: int, spacing: int = 32) -> DataFrame:
    """Build the chunk dictionary of ``docs``, with enough overlap for phrases of ``max_words``."""
    if max_words < 2:
        raise ValueError("a phrase has at least two words")
    return prefix_free.parse(docs, max_words - 1, spacing)


def frequent_phrases(
    dictionary: DataFrame,
    max_words: int,
    min_count: int,
    max_filter_bits: int = MAX_FILTER_BITS,
) -> DataFrame:
    """Return ``lang``, ``phrase`` and ``count`` for phrases seen at least ``min_count`` times."""
    spark = dictionary.sparkSession
    min_buckets = math.ceil(frames.total(dictionary, F.col("owns")) / _WORDS_PER_BUCKET)
    run_pass = partial(
        _count, dictionary, max(min_buckets, get_parallelism(spark)), min_count
    )
    passes = [run_pass(range(1, 3), None)]
    for size in range(3, max_words + 1, 2):
        bloom_filter = spark.sparkContext.broadcast(
            _build_bloom_filter(passes[-1], size - 1, max_filter_bits)
        )
        passes.append(run_pass(range(size, min(size + 1, max_words) + 1), bloom_filter))
        bloom_filter.unpersist()
    return reduce(DataFrame.unionByName, passes)


@frames.stored
def _count(
    dictionary: DataFrame,
    buckets: int,
    min_count: int,
    sizes: range,
    known: Broadcast | None,
) -> DataFrame:
    """Count the frequent phrases whose lengths are in ``sizes``.

    ``known`` is an optional Bloom filter of the frequent phrases with ``sizes[0] - 1`` words.
    """

    def count_block(
        langs: pa.Array, chunks: pa.Array, owned_counts: pa.Array, frequencies: pa.Array
    ) -> Iterator[tasks.Columns]:
        block = _PhraseBlock(langs, chunks)
        weights = np.repeat(frequencies.to_numpy(), block.words.counts)
        if known:
            cells, masks = block.filter_places(sizes[0] - 1, len(known.value))
            rare_cumsum = arrays.lengths_to_offsets(known.value[cells] & masks == 0)
        for size in sizes:
            positions = block.owned_phrases(size, owned_counts.to_numpy())
            if known:
                positions = positions[
                    rare_cumsum[positions]
                    == rare_cumsum[positions + size - sizes[0] + 2]
                ]
            positions, counts = block.add_up(positions, size, weights[positions])
            yield {**block.spell(positions, size, buckets), "count": counts}

    chunks = dictionary.select("lang", "chunk", "owns", "frequency")
    schema = "lang STRING, bucket BIGINT, phrases BINARY, counts ARRAY<BIGINT>"
    totals = tasks.fold_groups(
        tasks.map_blocks(chunks, count_block, schema, gather=_pack_phrase_batches),
        ["lang", "bucket"],
        partial(_sum_bucket, min_count),
        "lang STRING, phrase BINARY, count BIGINT",
    )
    return totals.withColumn("phrase", F.col("phrase").cast("string"))


class _PhraseBlock:
    """Chunks or phrases with their languages. A phrase's position is its first word's index."""

    def __init__(self, langs: pa.Array, chunks: pa.Array) -> None:
        self.texts = Texts.of(chunks)
        self.words = Words(self.texts, WORD_BYTES)
        encoded = langs.cast(pa.large_binary()).dictionary_encode()
        self._langs = encoded.dictionary
        self._lang_of = np.repeat(
            encoded.indices.to_numpy().astype(np.int64), self.words.counts
        )
        salts = np.array(
            [xxh3_64_intdigest(lang) for lang in self._langs.to_pylist()], np.uint64
        )
        self._hashes = (
            self.words.vocabulary_hashes()[0][self.words.ids] ^ salts[self._lang_of]
        )

    def owned_phrases(self, size: int, owned_counts: np.ndarray) -> np.ndarray:
        """Locate the ``size``-word phrases that start at an owned word and cross no full stop."""
        words = self.words
        positions = arrays.concat_ranges(
            words.offsets[:-1], np.clip(words.counts - size + 1, 0, owned_counts)
        )
        for offset in range(size - 1):
            positions = positions[
                self.texts.data[words.ends[positions + offset]] != FULL_STOP
            ]
        return positions

    def add_up(
        self, positions: np.ndarray, size: int, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one position and the sum of ``weights`` for each distinct phrase."""
        codes = self._lang_of[positions]
        word_ids = self.words.ids
        for offset in range(size):
            codes, uniques = pd.factorize(
                codes * len(self.words) + word_ids[positions + offset]
            )
        representatives, totals = np.zeros((2, len(uniques)), np.int64)
        representatives[codes] = positions
        np.add.at(totals, codes, weights)
        return representatives, totals

    def spell(self, positions: np.ndarray, size: int, buckets: int) -> tasks.Columns:
        """Return ``lang``, ``bucket`` and ``phrase`` columns. Each phrase ends with a full stop."""
        starts = self.words.starts[positions]
        phrases = self.texts.cut(
            starts, self.words.ends[positions + size - 1] + 1 - starts
        )
        phrases.data[phrases.offsets[1:] - 1] = FULL_STOP
        lang_ids = self._lang_of[positions].astype(np.int32)
        return {
            "lang": pa.DictionaryArray.from_arrays(lang_ids, self._langs),
            "bucket": self._place(positions, size, buckets).astype(np.int32),
            "phrase": phrases.to_arrow(),
        }

    def filter_places(
        self, size: int, cell_count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the Bloom filter cell and bit mask for the ``size`` words at every position."""
        bit_indices = self._place(
            np.arange(len(self.words) - size + 1), size, 64 * cell_count
        )
        return bit_indices >> 6, 1 << (bit_indices & 63)

    def _place(self, positions: np.ndarray, size: int, num_slots: int) -> np.ndarray:
        hashes = self._hashes[positions]
        for offset in range(1, size):
            hashes = arrays.mix64(hashes) + self._hashes[positions + offset]
        return (hashes % np.uint64(num_slots)).view(np.int64)


def _pack_phrase_batches(parts: Iterator[tasks.Columns]) -> Iterator[tasks.Columns]:
    """Batch phrases across blocks and pack each batch into one row per language and bucket."""
    for first in parts:
        tables = [pa.table(first)]
        while sum(map(len, tables)) < _PACK_BATCH_SIZE and (part := next(parts, None)):
            tables.append(pa.table(part))
        if non_empty := [table for table in tables if len(table)]:
            yield _pack_by_bucket(
                *(
                    column.combine_chunks()
                    for column in pa.concat_tables(non_empty).columns
                )
            )


def _pack_by_bucket(
    langs: pa.DictionaryArray, buckets: pa.Array, phrases: pa.Array, counts: pa.Array
) -> tasks.Columns:
    group_keys = langs.indices.to_numpy().astype(np.int64) << 32 | buckets.to_numpy()
    order = np.argsort(group_keys)
    group_offsets = np.flatnonzero(np.diff(group_keys[order], prepend=-1, append=-1))
    sorted_phrases = Texts.of(phrases.take(order))
    first_rows = order[group_offsets[:-1]]
    return {
        "lang": langs.take(first_rows).dictionary_decode(),
        "bucket": buckets.take(first_rows),
        "phrases": Texts(
            sorted_phrases.data, sorted_phrases.offsets[group_offsets]
        ).to_arrow(),
        "counts": arrays.to_list_array(counts.take(order), group_offsets),
    }


def _sum_bucket(
    min_count: int,
    lang: pa.Scalar,
    bucket: pa.Scalar,
    batches: Iterator[pa.RecordBatch],
) -> tasks.Columns:
    parts, counts, num_buffered = [], [], 0
    for batch in batches:
        if num_buffered > _WORDS_PER_BUCKET:
            phrases, totals = _sum_by_phrase(parts, counts)
            parts = [phrases]
            counts = [totals]
            num_buffered = 0
        data = Texts.of(batch["phrases"]).data
        parts.append(
            Texts(data, np.append(0, np.flatnonzero(data == FULL_STOP) + 1)).to_arrow()
        )
        counts.append(batch["counts"].flatten().to_numpy())
        num_buffered += len(counts[-1])
    phrases, totals = _sum_by_phrase(parts, counts)
    frequent = np.flatnonzero(totals >= min_count)
    return {
        "lang": pa.repeat(lang, len(frequent)),
        "phrase": pc.binary_slice(phrases.take(frequent), 0, -1),
        "count": totals[frequent],
    }


def _sum_by_phrase(
    parts: list[pa.Array], counts: list[np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    encoded = pa.concat_arrays(parts).dictionary_encode()
    totals = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(totals, encoded.indices.to_numpy(), np.concatenate(counts))
    return encoded.dictionary, totals


def _build_bloom_filter(counts: DataFrame, size: int, max_bits: int) -> np.ndarray:
    """Build a Bloom filter of 64-bit cells, setting one bit per counted ``size``-word phrase."""
    phrases = counts.where(F.size(F.split("phrase", " ")) == size).select(
        "lang", "phrase"
    )
    cell_count = max(1, min(_FILTER_BITS_PER_PHRASE * phrases.count(), max_bits) // 64)

    def compute_masks(langs: pa.Array, texts: pa.Array) -> Iterator[tasks.Columns]:
        cells, masks = _PhraseBlock(langs, texts).filter_places(size, cell_count)
        yield {"cell": cells[::size], "bits": masks[::size]}

    phrase_masks = tasks.map_blocks(phrases, compute_masks, "cell INT, bits BIGINT")
    cells, masks = phrase_masks.groupBy("cell").agg(F.bit_or("bits")).toArrow().columns
    bloom_filter = np.zeros(cell_count, np.int64)
    bloom_filter[cells.to_numpy()] = masks.to_numpy()
    return bloom_filter
