"""Store a block of texts as one contiguous UTF-8 byte array and split it into words."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from tillcast.llm import arrays


def byte_class(members: bytes, negate: bool = False) -> bytes:
    """Build a :meth:`Texts.matches` lookup table for ``members``, inverted if ``negate`` is set."""
    return bytes((byte in members) != negate for byte in range(256))


NOT_SPACE = byte_class(b" \t\n\v\f\r", negate=True)
UTF8_CONTINUATION = byte_class(bytes(range(0x80, 0xC0)))


@dataclass(frozen=True)
class Texts:
    """A block of texts in one buffer, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Texts":
        """Create a view of an Arrow string or binary array, treating nulls as empty texts."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lowered(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def matches(self, lookup_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that match a :func:`byte_class` table."""
        return np.frombuffer(self.data.tobytes().translate(lookup_table), bool)

    def count(self, lookup_table: bytes) -> np.ndarray:
        return arrays.count_per_row(self.matches(lookup_table), self.offsets)

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> "Texts":
        """Extract the given byte ranges of ``data`` as separate texts."""
        return Texts(
            self.data[arrays.concat_ranges(starts, lengths)],
            arrays.lengths_to_offsets(lengths),
        )

    def without(self, mask: np.ndarray) -> "Texts":
        """Return the texts with the bytes selected by ``mask`` removed."""
        lengths = self.lengths - arrays.count_per_row(mask, self.offsets)
        return Texts(self.data[~mask], arrays.lengths_to_offsets(lengths))

    def character_spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Convert sorted byte ranges of ``data`` to per-text lists of code point spans."""
        continuation_positions = np.flatnonzero(self.matches(UTF8_CONTINUATION))
        char_offsets = (
            pos - np.searchsorted(continuation_positions, pos)
            for pos in (starts, ends, self.offsets)
        )
        return arrays.to_span_array(*char_offsets)


class Words:
    """The words in a block of texts, defined as maximal runs of word bytes.

    ``starts`` and ``ends`` are byte offsets into the block; ``offsets`` delimits each text's words.
    """

    def __init__(self, texts: Texts, word_bytes: bytes = NOT_SPACE) -> None:
        self._texts = texts
        self._inside = texts.matches(word_bytes)
        self.starts, self.ends = arrays.find_runs(self._inside, texts.offsets)
        self.offsets = np.searchsorted(self.starts, texts.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def ids(self) -> np.ndarray:
        """Each word's index in :attr:`vocabulary`. Only valid within this block."""
        return self._encoded.indices.to_numpy()

    @property
    def vocabulary(self) -> pa.LargeBinaryArray:
        return self._encoded.dictionary

    def vocabulary_hashes(self) -> np.ndarray:
        """Return two independent 64-bit hashes per distinct word, stable across blocks."""
        digests = b"".join(
            map(xxh3_128_digest, self.vocabulary.to_numpy(zero_copy_only=False))
        )
        return np.frombuffer(digests, "<u8").reshape(-1, 2).T

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        offsets = arrays.lengths_to_offsets(self.ends - self.starts)
        return (
            Texts(self._texts.data[self._inside], offsets)
            .to_arrow()
            .dictionary_encode()
        )
