"""Find benchmark text in training documents, with one FM-index per shard of the corpus."""

import math
import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm import arrays, frames, tasks
from tillcast.llm.fm_index import FmIndex
from tillcast.llm.texts import Texts, Words, byte_class

_WORD_BYTES = byte_class(
    (string.ascii_lowercase + string.digits).encode() + bytes(range(128, 256))
)
_HITS_SCHEMA = (
    "n_words BIGINT, n_hit BIGINT, item_ids ARRAY<STRING>, "
    f"word_spans {frames.SPANS_TYPE}, spans {frames.SPANS_TYPE}"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: float = 5,
    shard_bytes: int = tasks.BLOCK_BYTES,
    benchmark_bytes: int = 16 << 20,
) -> DataFrame:
    """Flag words in ``docs`` that match a phrase from ``benchmark`` (``item_id``, ``text``).

    Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased. A
    phrase is an n-gram of ``window`` words from an item, or the whole item if it is shorter. Adds:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a match;
    - ``item_ids``: the distinct IDs of the matched items, as sorted strings;
    - ``word_spans`` and ``spans``: the merged matches, as word and code point offsets;
    - ``contaminated``: whether ``n_hit`` is positive and at least ``min_percent`` of ``n_words``.

    Each task indexes its documents in shards of ``shard_bytes``, so no text is shuffled. The
    benchmark is broadcast in chunks of about ``benchmark_bytes``, with one pass per chunk.

    Null and empty texts in either input have no words. Items with a null ID still match but are
    omitted from ``item_ids``. Rows are evaluated independently, so duplicate rows and null document
    IDs don't affect the results.

    Result columns overwrite input columns of the same name; all other columns are preserved. Empty
    input produces empty output.
    """
    columns = F.col("item_id").cast("string"), frames.text().alias("text")
    items_df = benchmark.select(*columns).distinct()
    total_bytes = frames.total(
        items_df, F.octet_length(F.concat_ws(" ", "item_id", "text"))
    )
    num_chunks = max(1, math.ceil(total_bytes / benchmark_bytes))

    annotated_df = docs.withColumns(
        {
            "word_spans": F.array().cast(frames.SPANS_TYPE),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    for chunk_id in range(num_chunks):
        chunk_df = items_df.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_chunks)) == chunk_id
        )
        annotated_df = _search_benchmark_chunk(
            frames.store(annotated_df) if chunk_id else annotated_df,
            chunk_df,
            window,
            shard_bytes,
        )

    n_hit = F.col("n_hit")
    return annotated_df.withColumns(
        {
            "item_ids": F.array_sort(F.array_distinct(F.array_compact("item_ids"))),
            "contaminated": (n_hit > 0)
            & (100 * n_hit >= min_percent * F.col("n_words")),
        }
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop documents that :func:`find_contamination` flags as contaminated; keep the rest as is."""
    return frames.filter_by_operator(
        docs,
        lambda df: find_contamination(df, benchmark, **options),
        ~F.col("contaminated"),
    )


def cut_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return all documents with the spans matched by :func:`find_contamination` removed."""
    cleaned_text = frames.replace_spans(
        F.col("text"), F.col("spans"), lambda span: F.lit("")
    )
    return frames.rewrite_text(
        docs, lambda df: find_contamination(df, benchmark, **options), cleaned_text
    )


@dataclass(frozen=True)
class _Phrases:
    """Phrase ``i`` is ``words[starts[i]:starts[i] + lengths[i]]`` and belongs to ``items[i]``."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array
    window: int

    @classmethod
    def of(cls, benchmark: pa.Table, window: int) -> "_Phrases":
        words = Words(
            Texts.of(benchmark["text"].combine_chunks()).lowered(), _WORD_BYTES
        )
        lengths = np.minimum(words.counts, window)
        phrase_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        items = np.repeat(np.arange(len(phrase_counts)), phrase_counts)
        starts = arrays.concat_ranges(words.offsets[:-1], phrase_counts)
        item_ids = benchmark["item_id"].combine_chunks()
        return cls(
            words.vocabulary, words.ids, starts, lengths[items], items, item_ids, window
        )

    def search(self, index: FmIndex, symbols: np.ndarray) -> pd.DataFrame:
        """Return the ``first`` row, ``rows``, ``length`` and ``item`` of phrases found in ``index``.

        Every full window contains an aligned tile of half its length. There are far fewer tiles
        than windows, so searching them first is a cheap prefilter that prunes nearly all windows.
        """
        words = symbols[self.words]
        tile_size = (self.window + 1) // 2
        tile_starts = np.arange(len(words) // tile_size) * tile_size
        _, tile_match_counts = index.search(
            words, tile_starts, np.full(len(tile_starts), tile_size)
        )
        is_candidate = self.lengths < self.window
        is_candidate[~is_candidate] = (
            tile_match_counts[-(-self.starts[~is_candidate] // tile_size)] > 0
        )

        lengths = self.lengths[is_candidate]
        first_rows, match_counts = index.search(
            words, self.starts[is_candidate], lengths
        )
        results = {
            "first": first_rows,
            "rows": match_counts,
            "length": lengths,
            "item": self.items[is_candidate],
        }
        return pd.DataFrame(results)[match_counts > 0]


def _search_benchmark_chunk(
    docs: DataFrame, items_df: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Merge one benchmark chunk's matches into the existing ``word_spans`` and ``item_ids``."""
    broadcast_phrases = docs.sparkSession.sparkContext.broadcast(
        _Phrases.of(items_df.toArrow(), window)
    )
    inputs = [frames.text(), F.col("word_spans"), F.col("item_ids")]
    return tasks.add_columns(
        docs,
        lambda *shard: _search_shard(broadcast_phrases.value, *shard),
        inputs,
        _HITS_SCHEMA,
        shard_bytes,
    )


def _search_shard(
    phrases: _Phrases, strings: pa.Array, prior_spans: pa.Array, prior_items: pa.Array
) -> tasks.Columns:
    texts = Texts.of(strings).lowered()
    words = Words(texts, _WORD_BYTES)
    # Symbol 0 terminates each document and appears in no phrase, so matches can't span documents.
    index = FmIndex(np.insert(words.ids + 1, words.offsets[1:], 0))
    symbols = (
        pc.add(pc.index_in(phrases.vocabulary, words.vocabulary), 1)
        .fill_null(-1)
        .to_numpy()
    )
    matches = phrases.search(index, symbols)

    # Identical phrases map to the same index rows, so deduplicate before locating them.
    matches["phrase"] = matches.groupby(["first", "length"]).ngroup()
    unique_matches = matches.drop_duplicates("phrase")
    match_counts = unique_matches["rows"].to_numpy()
    positions = index.locate(
        arrays.concat_ranges(unique_matches["first"].to_numpy(), match_counts)
    )
    doc_indices = arrays.row_indices_at(
        positions, words.offsets + np.arange(len(words.offsets))
    )
    starts = positions - doc_indices

    hit_mask = arrays.spans_to_mask(
        len(words),
        starts,
        starts + unique_matches["length"].to_numpy().repeat(match_counts),
    )
    hit_mask |= arrays.spans_to_mask(
        len(words), *arrays.flatten_span_array(prior_spans, words.offsets)
    )
    starts, ends = arrays.find_runs(hit_mask, words.offsets)

    doc_matches = pd.DataFrame(
        {
            "doc": doc_indices,
            "phrase": unique_matches["phrase"].to_numpy().repeat(match_counts),
        }
    )
    doc_matches = (
        doc_matches.drop_duplicates()
        .merge(matches[["phrase", "item"]])
        .drop_duplicates(["doc", "item"])
    )
    prior_ids, prior_doc_indices = arrays.flatten_list_array(prior_items)
    new_ids = phrases.item_ids.take(doc_matches["item"].to_numpy()).cast(prior_ids.type)
    item_ids = pa.concat_arrays([prior_ids, new_ids])
    doc_indices = np.concatenate([prior_doc_indices, doc_matches["doc"]])
    item_offsets = arrays.lengths_to_offsets(
        np.bincount(doc_indices, minlength=len(texts))
    )
    return {
        "n_words": words.counts,
        "n_hit": arrays.count_per_row(hit_mask, words.offsets),
        "item_ids": arrays.to_list_array(
            item_ids.take(np.argsort(doc_indices)), item_offsets
        ),
        "word_spans": arrays.to_span_array(starts, ends, words.offsets),
        "spans": texts.character_spans(words.starts[starts], words.ends[ends - 1]),
    }
