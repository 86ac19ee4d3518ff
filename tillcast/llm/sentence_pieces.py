"""Encode and decode documents with output identical to a SentencePiece BPE model.

The SentencePiece library is only used to load the model. Tasks receive the broadcast vocabulary,
split their texts into words, and encode each distinct word once with
:mod:`backtracking BPE <tillcast.llm.backtracking_bpe>`. No shuffle is needed.
"""

import codecs
import os
from array import array
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import cache
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from xxhash import xxh3_128_hexdigest

from tillcast.llm import arrays, frames, tasks
from tillcast.llm.backtracking_bpe import BacktrackingEncoder, BoundedCache
from tillcast.llm.texts import Texts
from tillcast.sources import files

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_MAX_MODEL_BYTES = 64 << 20
_WORD_CACHE_SIZE = 1 << 19
_MAX_CACHED_WORD_LENGTH = 64
# This text encodes differently if the model normalises input, is not BPE or lacks byte fallback.
_VALIDATION_TEXT = "  Ünbelievably\tcafé ﬁ ①  \n\U00013000 <s> tokenization 2024 "

# SentencePiece emits one U+FFFD per byte of an invalid sequence; Python emits one per sequence.
codecs.register_error(
    "each_byte", lambda error: ("�" * (error.end - error.start), error.end)
)


@dataclass(frozen=True)
class PieceModel:
    """A model's vocabulary, identified by ``digest``. Space markers are stored as plain spaces."""

    digest: str
    scores: dict[str, float] = field(compare=False)
    ids: dict[str, int] = field(compare=False)
    byte_ids: list[int] = field(compare=False)
    surfaces: list[bytes] = field(compare=False)
    end_id: int = field(compare=False)


def load_model(spark: SparkSession, path: str | None = None) -> PieceModel:
    """Load a model from any Spark-readable path, by default from ``TOKENIZER_DIR``.

    It must be a BPE model with byte fallback whose only preprocessing is to replace spaces with
    the space marker and add a dummy prefix.
    """
    path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).absolute().as_uri()
    if files.size(spark, path) > _MAX_MODEL_BYTES:
        raise ValueError(f"{path} is too large to send to every task")
    content = files.read_bytes(spark, path)
    processor = SentencePieceProcessor(model_proto=content)

    ids, surfaces = {}, []
    for piece_id in range(processor.get_piece_size()):
        piece = processor.id_to_piece(piece_id)
        if processor.is_byte(piece_id):
            surfaces.append(bytes.fromhex(piece[3:5]))
        elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
            surfaces.append(processor.decode([piece_id]).encode())
        else:
            ids[piece.replace(_SPACE_MARK, " ")] = piece_id
            surfaces.append(piece.replace(_SPACE_MARK, " ").encode())
    scores = {piece: processor.get_score(piece_id) for piece, piece_id in ids.items()}
    byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    digest = xxh3_128_hexdigest(content)
    model = PieceModel(digest, scores, ids, byte_ids, surfaces, processor.eos_id())

    if _get_codec(model).encode(pa.array([_VALIDATION_TEXT]))[0].as_py()[
        :-1
    ] != processor.encode(_VALIDATION_TEXT):
        raise ValueError(
            f"{path} is not a merge model with byte fallback and no normalisation"
        )
    return model


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``token_ids``: the full text's ids followed by EOS. Null or empty text yields only EOS.

    Invalid UTF-8 bytes are read as U+FFFD. Each row is encoded independently.

    An existing ``token_ids`` column is overwritten; all other columns are preserved. Empty input
    produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def encode_block(strings: pa.Array) -> tasks.Columns:
        return {"token_ids": _get_codec(broadcast_model.value).encode(strings)}

    return tasks.add_columns(
        docs, encode_block, [_valid_text()], "token_ids ARRAY<INT>"
    )


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. Null arrays and null ids produce no text.

    An out-of-vocabulary id raises an error, since it indicates a model mismatch.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def decode_block(token_ids: pa.Array) -> tasks.Columns:
        return {"decoded": _get_codec(broadcast_model.value).decode(token_ids)}

    token_ids = F.array_compact(F.col("token_ids").cast("array<int>"))
    return tasks.add_columns(df, decode_block, [token_ids], "decoded STRING")


def round_trip(
    docs: DataFrame, model: PieceModel, decoded_col: str = "decoded"
) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one pass, writing the text to ``decoded_col``.

    The decoded text matches the input, except that any literal "▁" becomes a space.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def round_trip_block(strings: pa.Array) -> tasks.Columns:
        codec = _get_codec(broadcast_model.value)
        token_ids = codec.encode(strings)
        return {"token_ids": token_ids, decoded_col: codec.decode(token_ids)}

    schema = f"token_ids ARRAY<INT>, `{decoded_col}` STRING"
    return tasks.add_columns(docs, round_trip_block, [_valid_text()], schema)


def _valid_text() -> Column:
    return F.make_valid_utf8(frames.text())


class _Codec:
    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._encoder = BacktrackingEncoder(model.scores)
        self._known = BoundedCache(self._encode_word, _WORD_CACHE_SIZE)
        self._never_joined = _never_joined(model.ids)
        self._surfaces = pa.array(model.surfaces, pa.large_binary())
        self._byte_ids = frozenset(model.byte_ids)
        self._is_high_byte = np.isin(
            np.arange(len(model.surfaces)), model.byte_ids[0x80:]
        )
        self._opens_with_mark = np.zeros(len(model.surfaces), bool)
        self._opens_with_mark[
            [piece_id for piece, piece_id in model.ids.items() if piece[0] == " "]
        ] = True
        self._is_silent = Texts.of(self._surfaces).lengths == 0

    def encode(self, strings: pa.Array) -> pa.ListArray:
        words, word_offsets = self._split(strings)
        dict_encoded = words.dictionary_encode()
        packed_ids = [
            (
                self._known[word]
                if len(word) <= _MAX_CACHED_WORD_LENGTH
                else self._encode_word(word)
            )
            for word in dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        tokens = Texts.of(
            pa.array(packed_ids, pa.large_binary()).take(dict_encoded.indices)
        )
        offsets = tokens.offsets[word_offsets] // 4
        token_ids = np.insert(
            tokens.data.view(np.int32), offsets[1:], self._model.end_id
        )
        return arrays.to_list_array(token_ids, offsets + np.arange(len(offsets)))

    def decode(self, token_id_lists: pa.ListArray) -> pa.Array:
        flat_ids, rows = arrays.flatten_list_array(token_id_lists)
        token_ids = flat_ids.to_numpy()
        offsets = np.searchsorted(rows, np.arange(len(token_id_lists) + 1))
        surfaces = Texts.of(self._surfaces.take(flat_ids))
        texts = Texts(surfaces.data, surfaces.offsets[offsets]).to_arrow().to_pylist()
        for row in np.unique(rows[self._is_high_byte[token_ids]]):
            texts[row] = self._join_with_care(
                token_ids[offsets[row] : offsets[row + 1]].tolist()
            )

        nonempty_indices = np.flatnonzero(~self._is_silent[token_ids])
        first_indices = nonempty_indices[
            np.diff(rows[nonempty_indices], prepend=-1) > 0
        ]
        for row in rows[first_indices[self._opens_with_mark[token_ids[first_indices]]]]:
            texts[row] = texts[row][1:]
        return pa.array(texts, pa.binary())

    def _split(self, strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split at boundaries no piece can cross. Return the "words" and their per-text offsets."""
        texts = Texts.of(pc.replace_substring(strings, _SPACE_MARK, " "))
        is_nonempty = texts.lengths > 0
        data = np.insert(texts.data, texts.offsets[:-1][is_nonempty], ord(" "))
        offsets = texts.offsets + arrays.lengths_to_offsets(is_nonempty)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._never_joined.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary)
        return Texts(data, starts).to_arrow(), np.searchsorted(starts, offsets)

    def _encode_word(self, word: bytes) -> bytes:
        piece_to_id, token_ids = self._model.ids, []
        for piece in self._encoder.split(word.decode()):
            if piece in piece_to_id:
                token_ids.append(piece_to_id[piece])
            else:
                piece_bytes = piece.replace(" ", _SPACE_MARK).encode()
                token_ids.extend(self._model.byte_ids[byte] for byte in piece_bytes)
        return array("i", token_ids).tobytes()

    def _join_with_care(self, token_ids: list[int]) -> bytes:
        """Concatenate pieces, replacing invalid UTF-8 separately in each run of byte pieces."""
        runs = groupby(token_ids, self._byte_ids.__contains__)
        segments = (
            b"".join(map(self._model.surfaces.__getitem__, run)) for _, run in runs
        )
        return "".join(
            segment.decode(errors="each_byte") for segment in segments
        ).encode()


def _never_joined(pieces: Iterable[str]) -> np.ndarray:
    """Build a lookup table of byte pairs that span a character boundary and occur in no piece."""
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    for first, second in {
        pair for piece in pieces for pair in pairwise(piece.encode())
    }:
        can_split[first, second] = False
    return can_split.ravel()


@cache
def _get_codec(model: PieceModel) -> _Codec:
    """Return the model's per-process codec, so that its word cache is reused across tasks."""
    return _Codec(model)
