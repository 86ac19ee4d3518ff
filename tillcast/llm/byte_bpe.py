"""Encode and decode documents with byte-level BPE, matching tiktoken for a given rank file.

Each task :mod:`pre-tokenizes <tillcast.llm.pre_tokens>` a batch of texts and applies merges to the
distinct pieces in :mod:`padded matrices <tillcast.llm.matrix_merges>`. There are no special tokens,
and no shuffle is needed.
"""

import base64
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import arrays, frames, matrix_merges, pre_tokens, tasks
from tillcast.llm.texts import Texts
from tillcast.sources import files

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

_MAX_FILE_BYTES = 16 << 20


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Lookup tables for encoding and decoding. ``tokens`` is null at unused ranks."""

    tokens: pa.LargeBinaryArray
    byte_ids: np.ndarray
    pairs: matrix_merges.PairTable
    classes: np.ndarray

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> "Vocabulary":
        by_rank = {rank: token for token, rank in ranks.items()}
        if len(by_rank) < len(ranks) or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError(
                "every byte needs a token, and every token a rank of its own"
            )
        return cls(
            pa.array(
                [by_rank.get(rank) for rank in range(max(by_rank) + 1)],
                pa.large_binary(),
            ),
            np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            matrix_merges.PairTable(ranks),
            pre_tokens.character_classes(),
        )

    def encode(self, strings: pa.Array) -> pa.ListArray:
        pieces, piece_offsets = pre_tokens.split(Texts.of(strings), self.classes)
        dict_encoded = pieces.to_arrow().dictionary_encode()
        ids = self._encode_pieces(dict_encoded.dictionary).take(dict_encoded.indices)
        return arrays.to_list_array(ids.values, ids.offsets.to_numpy()[piece_offsets])

    def decode(self, token_ids: pa.ListArray) -> pa.LargeBinaryArray:
        token_bytes = self.tokens.take(token_ids.flatten())
        if token_bytes.null_count:
            raise ValueError("an id is not in the vocabulary")
        concatenated = Texts.of(token_bytes)
        token_offsets = arrays.lengths_to_offsets(
            token_ids.value_lengths().fill_null(0).to_numpy()
        )
        return Texts(concatenated.data, concatenated.offsets[token_offsets]).to_arrow()

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        texts = Texts.of(pieces)
        ids, offsets = matrix_merges.merge(
            self.byte_ids[texts.data], texts.offsets, self.pairs
        )
        starts, counts = offsets[:-1], np.diff(offsets)
        # A piece found in the vocabulary encodes as one token, even if no merges produce it.
        exact_ids = pc.index_in(pieces, self.tokens).fill_null(-1).to_numpy()
        ids[starts[exact_ids >= 0]] = exact_ids[exact_ids >= 0]
        counts[exact_ids >= 0] = 1
        return arrays.to_list_array(
            ids[arrays.concat_ranges(starts, counts)], arrays.lengths_to_offsets(counts)
        )


def load_ranks(spark: SparkSession, path: str | None = None) -> Vocabulary:
    """Load a rank file from any Spark-readable path, by default from ``TOKENIZER_DIR``.

    Each line contains a base64-encoded token and its rank.
    """
    path = (
        path
        or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE).absolute().as_uri()
    )
    if files.size(spark, path) > _MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to send to every task")
    fields = files.read_bytes(spark, path).split()
    return Vocabulary.of(
        dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each text into ``token_ids`` without truncation. Null and empty texts yield no ids.

    Invalid UTF-8 is replaced with U+FFFD. Pairs of equal rank merge leftmost first. Duplicate rows
    are preserved. An existing ``token_ids`` column is replaced, and all other columns are kept.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(strings: pa.Array) -> tasks.Columns:
        return {"token_ids": broadcast_vocab.value.encode(strings)}

    return tasks.add_columns(
        docs, encode_batch, [_valid_utf8_text()], "token_ids ARRAY<INT>"
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``decoded`` with the bytes of ``token_ids``. Null lists and ids yield no bytes.

    The output is binary because the ids may end mid-character. An out-of-vocabulary id raises an
    error, since it indicates the wrong rank file.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batch(token_ids: pa.Array) -> tasks.Columns:
        return {"decoded": broadcast_vocab.value.decode(token_ids)}

    token_ids = F.array_compact(F.col("token_ids").cast("array<int>"))
    return tasks.add_columns(df, decode_batch, [token_ids], "decoded BINARY")


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply :func:`encode` and :func:`decode` in a single pass."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def round_trip_batch(strings: pa.Array) -> tasks.Columns:
        token_ids = broadcast_vocab.value.encode(strings)
        return {
            "token_ids": token_ids,
            "decoded": broadcast_vocab.value.decode(token_ids),
        }

    return tasks.add_columns(
        docs,
        round_trip_batch,
        [_valid_utf8_text()],
        "token_ids ARRAY<INT>, decoded BINARY",
    )


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(frames.text())
