"""An FM-index (Ferragina and Manzini, 2000) with vectorized batch queries."""

import numpy as np

from tillcast.llm import arrays
from tillcast.llm.difference_cover import suffix_array

_ONE = np.uint64(1)


class RankedBits:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = arrays.lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        words = self._words[positions >> 6]
        return (words >> (positions & 63).astype(np.uint64) & _ONE).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        low_mask = (_ONE << (positions & 63).astype(np.uint64)) - _ONE
        return self._before[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_mask
        )

    def follow(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map ``positions`` through a stable partition that puts all zeros before all ones."""
        ones_before = self.rank(positions)
        return np.where(bits, self.zeros + ones_before, positions - ones_before)


class WaveletTree:
    """A sequence stored as one level per bit, with each level's nodes concatenated in a bit vector."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels: list[tuple[int, RankedBits]] = []
        for shift in reversed(range(int(symbols.max()).bit_length())):
            bits = (symbols & 1 << shift) != 0
            self._levels.append((1 << shift, RankedBits(bits)))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        leaf_starts = np.flatnonzero(np.diff(symbols, prepend=-1))
        self._leaf_start = np.zeros(int(symbols.max()) + 1, np.int64)
        self._leaf_start[symbols[leaf_starts]] = leaf_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must be in the sequence."""
        for bit_mask, level in self._levels:
            positions = level.follow(positions, (symbols & bit_mask) != 0)
        return positions - self._leaf_start[symbols]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol and its rank at each of ``positions``."""
        symbols = np.zeros(len(positions), np.int64)
        for bit_mask, level in self._levels:
            bits = level.get(positions)
            symbols += bits * bit_mask
            positions = level.follow(positions, bits)
        return symbols, positions - self._leaf_start[symbols]


class FmIndex:
    """Finds phrases in a sequence of non-negative symbols without storing the original sequence.

    Stores the Burrows-Wheeler transform in a wavelet tree, and samples the suffix array at every
    ``sample_rate``-th text position.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16) -> None:
        text = np.append(symbols + 1, 0).astype(np.int32)
        suffixes = suffix_array(text)
        is_sampled = suffixes % sample_rate == 0
        self._tree = WaveletTree(text[suffixes - 1])
        self._first_row = arrays.lengths_to_offsets(np.bincount(text))
        self._sampled = RankedBits(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and match count for each phrase ``symbols[start:start + length]``.

        Uses backward search: each symbol narrows the range to rows starting with the suffix matched
        so far. Negative symbols never match.
        """
        symbol_counts = np.append(np.diff(self._first_row), 0)
        symbols = np.minimum(symbols + 1, len(symbol_counts) - 1)
        is_known = (symbols > 0) & (symbol_counts[symbols] > 0)
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._first_row[-1])
        active = np.arange(len(starts))
        for step in range(1, int(lengths.max(initial=0)) + 1):
            active = active[(lengths[active] >= step) & (low[active] < high[active])]
            positions = starts[active] + lengths[active] - step
            unmatched = active[~is_known[positions]]
            active = active[is_known[positions]]
            high[unmatched] = low[unmatched]
            symbol = symbols[positions[is_known[positions]]]
            for bound in (low, high):
                bound[active] = self._first_row[symbol] + self._tree.rank(
                    symbol, bound[active]
                )
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            symbols, ranks = self._tree.read(rows[~is_sampled])
            rows = self._first_row[symbols] + ranks
            steps = steps + 1
        return positions
