"""Vectorised byte-pair encoding (BPE) merges over padded matrices.

Pre-tokens of similar length are batched as the rows of a matrix. In each iteration, every row
merges its leftmost lowest-rank pair and is compacted, so the matrix shrinks by one column. Finished
rows are removed. A token's id is its rank, so a pair's rank is also the id of the merged token.
"""

from collections.abc import Iterator, Mapping

import numpy as np

from tillcast.llm import arrays

_PAD = -1
_NO_MERGE = np.iinfo(np.int32).max
_PADDED_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 512)

_SLOTS_PER_PAIR = 8
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class PairTable:
    """An open-addressing hash table mapping a token pair to the rank of its concatenated bytes."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        pairs = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(pairs, np.int32).reshape(-1, 3).T
        self._bits = (_SLOTS_PER_PAIR * len(pairs) + 1).bit_length()
        self._keys = np.zeros(1 << self._bits, np.int64)
        self._ranks = np.full(1 << self._bits, _NO_MERGE, np.int32)

        keys, slots = self._address(left, right)
        while len(keys):
            is_free = self._ranks[slots] == _NO_MERGE
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = self._next(slots[~inserted])

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's rank, or ``_NO_MERGE`` (above all valid ranks) if it cannot merge."""
        keys, slots = self._address(left.ravel(), right.ravel())
        ranks = self._ranks[slots]
        pending = np.flatnonzero((self._keys[slots] != keys) & (ranks != _NO_MERGE))
        while len(pending):
            slots[pending] = next_slots = self._next(slots[pending])
            ranks[pending] = next_ranks = self._ranks[next_slots]
            pending = pending[
                (self._keys[next_slots] != keys[pending]) & (next_ranks != _NO_MERGE)
            ]
        return ranks.reshape(left.shape)

    def _address(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's key and initial slot. Padding gives negative keys that never match."""
        keys = left.astype(np.int64) << 32 | right
        slots = keys.view(np.uint64) * _GOLDEN_RATIO >> np.uint64(64 - self._bits)
        return keys, slots.view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) % len(self._keys)


def merge(
    symbols: np.ndarray, offsets: np.ndarray, table: PairTable
) -> tuple[np.ndarray, np.ndarray]:
    """Apply all BPE merges to each row of a ragged array and return the new tokens and offsets."""
    starts, lengths = offsets[:-1], np.diff(offsets)
    merged, counts = symbols.copy(), lengths.copy()
    buckets = np.where(lengths > 1, np.searchsorted(_PADDED_WIDTHS, lengths), -1)

    for bucket, width in enumerate(_PADDED_WIDTHS):
        row_ids = np.flatnonzero(buckets == bucket)
        # A column of padding on either side gives every token two neighbours.
        matrix = np.full((len(row_ids), width + 2), _PAD, np.int32)
        mask = np.arange(width) < lengths[row_ids, None]
        matrix[:, 1:-1][mask] = symbols[
            arrays.concat_ranges(starts[row_ids], lengths[row_ids])
        ]
        for rows, tokens in _merge_matrix(matrix, row_ids, table):
            is_token = tokens != _PAD
            counts[rows] = is_token.sum(axis=1)
            merged[arrays.concat_ranges(starts[rows], counts[rows])] = tokens[is_token]

    for row in np.flatnonzero(buckets == len(_PADDED_WIDTHS)):
        tokens = _merge_long_row(symbols[starts[row] : offsets[row + 1]], table)
        counts[row] = len(tokens)
        merged[starts[row] : starts[row] + len(tokens)] = tokens
    return merged[arrays.concat_ranges(starts, counts)], arrays.lengths_to_offsets(
        counts
    )


def _merge_matrix(
    matrix: np.ndarray, row_ids: np.ndarray, table: PairTable
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ids and padded tokens of the rows that finish merging in each iteration."""
    ranks = table.rank_of(matrix[:, :-1], matrix[:, 1:])
    while len(row_ids):
        positions = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(row_ids)), positions]
        active = min_ranks != _NO_MERGE
        if not active.all():
            yield row_ids[~active], matrix[~active]
            row_ids = row_ids[active]
            matrix = matrix[active]
            ranks = ranks[active]
            positions = positions[active]
            min_ranks = min_ranks[active]

        rows = np.arange(len(row_ids))
        matrix = _compact(matrix, positions)
        ranks = _compact(ranks, positions)
        matrix[rows, positions] = min_ranks
        ranks[rows, positions - 1] = table.rank_of(
            matrix[rows, positions - 1], min_ranks
        )
        ranks[rows, positions] = table.rank_of(min_ranks, matrix[rows, positions + 1])


def _compact(matrix: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return ``matrix`` with the element at ``positions[i]`` removed from each row ``i``."""
    rows, width = matrix.shape
    return np.delete(matrix.ravel(), np.arange(rows) * width + positions).reshape(
        rows, width - 1
    )


def _merge_long_row(symbols: np.ndarray, table: PairTable) -> np.ndarray:
    """Merge a long row in batches, with the same result as merging one pair at a time.

    Pairs tied for the lowest rank merge from left to right until a merge creates a pair of equal
    or lower rank. All merges up to and including that one are applied in a single iteration.
    """
    row = np.pad(symbols, 1, constant_values=_PAD)
    ranks = table.rank_of(row[:-1], row[1:])
    while (min_rank := ranks.min()) != _NO_MERGE:
        tied = np.flatnonzero(ranks == min_rank)
        # Pairs overlap in a run of identical tokens, so only every other pair merges.
        run_starts = np.maximum.accumulate(
            np.where(np.diff(tied, prepend=-1) == 1, 0, tied)
        )
        positions = tied[(tied - run_starts) % 2 == 0]
        merged = np.full(len(positions), min_rank)
        left_ranks = table.rank_of(
            np.where(np.diff(positions, prepend=-2) == 2, merged, row[positions - 1]),
            merged,
        )
        right_ranks = table.rank_of(merged, row[positions + 2])
        conflicts = np.flatnonzero(np.minimum(left_ranks, right_ranks) <= min_rank)
        num_merges = conflicts[0] + 1 if len(conflicts) else len(positions)

        row = np.delete(row, positions[:num_merges])
        ranks = np.delete(ranks, positions[:num_merges])
        positions = positions[:num_merges] - np.arange(num_merges)
        row[positions] = min_rank
        ranks[positions] = right_ranks[:num_merges]
        ranks[positions - 1] = left_ranks[:num_merges]
    return row[1:-1]
