r"""Split texts into the pre-tokens that a byte-level BPE encodes independently.

Pre-tokens are the matches of this pattern, computed for a whole block of texts at once::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import sys
from functools import cache

import numpy as np
import tiktoken

from tillcast.llm.texts import UTF8_CONTINUATION, Texts

# Character classes and contraction suffixes used by the pattern.
_OTHER, _LETTER, _NUMBER, _WHITE = range(4)
_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _WHITE: r"\s"}
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@cache
def character_classes() -> np.ndarray:
    """Return the character class of every code point according to tiktoken.

    Each Unicode version adds letters, so any other library's tables would split some texts
    differently.
    """
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
    all_chars = code_points.astype("<u4").tobytes().decode("utf-32-le")
    ranks = {bytes([byte]): byte for byte in range(256)}
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in _CLASS_PATTERNS.items():
        encoding = tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        classes[_code_points(bytes(encoding.encode_ordinary(all_chars)))] = char_class
    return classes


def split(texts: Texts, classes: np.ndarray) -> tuple[Texts, np.ndarray]:
    """Return the pre-tokens of valid UTF-8 ``texts`` and the offsets that group them by text."""
    byte_offsets = np.flatnonzero(~texts.matches(UTF8_CONTINUATION))
    code_points = _code_points(texts.data.tobytes())
    char_classes = classes[code_points]
    is_whitespace = char_classes == _WHITE
    # Entry i marks the boundary before character i; the last entry is the end of the block.
    text_starts = np.zeros(len(code_points) + 1, bool)
    text_starts[np.searchsorted(byte_offsets, texts.offsets)] = True

    token_starts = text_starts.copy()
    token_starts[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    # Split before the last character of a whitespace run, unless the run ends the text.
    token_starts[:-2] |= is_whitespace[:-1] & ~is_whitespace[1:] & ~text_starts[1:-1]

    apostrophes = np.flatnonzero(token_starts[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~text_starts[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        token_starts[matches + 1] = False
        token_starts[matches + 1 + len(suffix)] = True

    token_offsets = np.append(byte_offsets[token_starts[:-1]], len(texts.data))
    return Texts(texts.data, token_offsets), np.searchsorted(
        token_offsets, texts.offsets
    )


def _code_points(utf8: bytes) -> np.ndarray:
    return np.frombuffer(utf8.decode().encode("utf-32-le"), "<u4")
