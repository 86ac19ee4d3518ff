"""Weighted word shingles and their DartMinHash signatures (Christiani, 2020).

Each shingle maps to a two-dimensional (weight, rank) space divided into unit regions. A region's
hash determines the number and location of its darts (pseudo-random points), so they are the same
for all documents. A dart hits a document if it falls within the document's weight for that shingle.
Each dart maps to one signature coordinate, which keeps the hit with the minimum rank. Two signatures
then match in a coordinate with probability equal to the documents' weighted Jaccard similarity.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd

from tillcast.llm import arrays
from tillcast.llm.texts import Texts, Words

_DART_BATCH_SIZE = 1 << 16
# Lookup table from 16 bits of a region's hash to its dart count, Poisson-distributed with mean 1.
_DART_COUNTS = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)


@dataclass(frozen=True)
class WeightedSets:
    """Flattened sets. The distinct ``elements`` and ``weights`` of set ``i`` start at ``offsets[i]``."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def sums(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum the per-element ``values`` within each set, defaulting to the weights."""
        values = self.weights if values is None else values
        return np.bincount(arrays.row_indices(self.offsets), values, len(self))

    def take(self, rows: np.ndarray) -> "WeightedSets":
        sizes = np.diff(self.offsets)[rows]
        indices = arrays.concat_ranges(self.offsets[rows], sizes)
        return WeightedSets(
            self.elements[indices],
            self.weights[indices],
            arrays.lengths_to_offsets(sizes),
        )

    def where(self, mask: np.ndarray) -> "WeightedSets":
        sizes = arrays.count_per_row(mask, self.offsets)
        return WeightedSets(
            self.elements[mask], self.weights[mask], arrays.lengths_to_offsets(sizes)
        )


def build_shingles(texts: Texts, width: int) -> WeightedSets:
    """Build each text's shingles of ``width`` words, weighted by 1 + ln(count).

    ASCII letters are lowercased. A shorter text yields one shingle, or none if it has no words.
    """
    words = Words(texts.lowered())
    padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    hashes = words.vocabulary_hashes()[0][words.ids]
    hashes = np.insert(hashes, words.offsets[1:].repeat(padding), 0)
    offsets = words.offsets + arrays.lengths_to_offsets(padding)
    starts = arrays.window_starts(offsets, width)
    elements = arrays.mix64(arrays.rolling_hashes(hashes, width)[starts])
    rows = arrays.row_indices(offsets)[starts]

    codes, uniques = pd.factorize(elements + rows.astype(np.uint64))
    unique_indices = np.empty(len(uniques), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    sizes = np.bincount(rows[unique_indices], minlength=len(texts))
    weights = 1 + np.log(np.bincount(codes))
    return WeightedSets(
        elements[unique_indices], weights, arrays.lengths_to_offsets(sizes)
    )


def compute_signatures(sets: WeightedSets, size: int) -> np.ndarray:
    """Compute a signature of ``size`` coordinates for each set. All sets must be non-empty.

    About ``size * ln(size)`` darts fill a signature, regardless of the number of elements. The few
    sets left with unfilled coordinates get additional passes over higher-rank regions.
    """
    target_darts = size * (math.log(size) + 2)
    depth = np.ceil(target_darts / sets.sums()).astype(np.int64)
    min_ranks = np.full((len(sets), size), np.inf)
    pending, passes = np.arange(len(sets)), 0
    while len(pending):
        region_counts = depth[pending] * np.diff(sets.offsets)[pending]
        for batch in arrays.batch_slices(region_counts, _DART_BATCH_SIZE):
            rows = pending[batch]
            ranks = _throw_darts(
                sets.take(rows), passes * depth[rows], depth[rows], size
            )
            min_ranks[rows] = np.minimum(min_ranks[rows], ranks)
        pending = pending[np.isinf(min_ranks[pending]).any(axis=1)]
        passes = passes + 1
    # Ranks are unique, so a dart's rank also serves as its ID.
    return min_ranks.view(np.uint64)


def _throw_darts(
    sets: WeightedSets, start_rank: np.ndarray, depth: np.ndarray, size: int
) -> np.ndarray:
    """Return the minimum hit rank per set and coordinate in ``[start_rank, start_rank + depth)``."""
    column_counts = np.ceil(sets.weights).astype(np.int64)
    weight_offsets = arrays.concat_ranges(np.zeros_like(column_counts), column_counts)
    rows = arrays.row_indices(sets.offsets).repeat(column_counts)
    remaining_weights = sets.weights.repeat(column_counts) - weight_offsets
    seeds = arrays.mix64(
        sets.elements.repeat(column_counts) + weight_offsets.astype(np.uint64)
    )

    column_ids = np.arange(len(rows)).repeat(depth[rows])
    rank_offsets = arrays.concat_ranges(start_rank[rows], depth[rows])
    seeds = arrays.mix64(seeds[column_ids] + rank_offsets.view(np.uint64))

    dart_counts = _DART_COUNTS[seeds.view(np.uint16)[::4]]
    region_ids = np.arange(len(seeds)).repeat(dart_counts)
    darts = arrays.mix64(arrays.concat_ranges(seeds.view(np.int64), dart_counts))
    # A dart's first 16 bits give its weight within the region; the next 16 select its coordinate.
    hash_parts = darts.view(np.uint16)
    column_ids = column_ids[region_ids]
    ranks = rank_offsets[region_ids] + (arrays.mix64(darts) >> np.uint64(11)) * 2.0**-53
    ranks[hash_parts[::4] >= remaining_weights[column_ids] * (1 << 16)] = np.inf
    coordinates = hash_parts[1::4].astype(np.int64) * size >> 16

    min_ranks = np.full(len(sets) * size, np.inf)
    np.minimum.at(min_ranks, rows[column_ids] * size + coordinates, ranks)
    return min_ranks.reshape(-1, size)
