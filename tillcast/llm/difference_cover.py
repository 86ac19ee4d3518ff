"""Suffix sorting with the difference cover {1, 2} modulo 3 (Kärkkäinen and Sanders, 2003)."""

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. ``symbols`` must be non-negative."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.zeros(size + 4, np.int64)
    text[:size] = symbols
    text[:size] += 1
    pairs = _pair_codes(text)
    sample, is_mod1 = _sort_sample(text, pairs, size)
    return _merge_non_sample(text, pairs, sample, is_mod1, size)


def _pair_codes(text: np.ndarray) -> np.ndarray:
    """Encode each adjacent symbol pair as an integer, leaving room for a third symbol or a rank."""
    base = int(text.max()) + 1
    pairs = text[:-1] * base + text[1:]
    if base * base * max(base, len(text)) >= 1 << 63:
        return np.unique(pairs, return_inverse=True)[1]
    return pairs


def _sort_sample(
    text: np.ndarray, pairs: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted suffixes at positions 1 and 2 modulo 3, and a mask of the mod-1 suffixes.

    Suffixes are ranked by their leading triple. If there are ties, the rank sequence is sorted
    recursively. The mod-1 half always ends in padding, so comparisons never cross into the mod-2 half.
    """
    mod1 = np.arange(1, size + 1, 3)
    sample = np.concatenate([mod1, np.arange(2, size, 3)])
    triples = pairs[sample] * (int(text.max()) + 1) + text[sample + 2]
    order = _fast_argsort(triples)
    triples = triples[order]
    is_new_triple = triples[1:] != triples[:-1]
    if not is_new_triple.all():
        triple_ranks = np.zeros(len(sample), np.int32)
        triple_ranks[order[1:]] = np.cumsum(is_new_triple, dtype=np.int32)
        del triples, is_new_triple, order
        order = suffix_array(triple_ranks)
    return sample[order], order < len(mod1)


def _merge_non_sample(
    text: np.ndarray,
    pairs: np.ndarray,
    sample: np.ndarray,
    is_mod1: np.ndarray,
    size: int,
) -> np.ndarray:
    """Sort the suffixes at multiples of 3, and merge them with the sorted sample.

    Advancing any two suffixes by one or two symbols puts both in the sample, so the sample ranks
    break any remaining tie.
    """
    scale = len(sample) + 1
    rank = np.zeros(len(text), np.int32)
    rank[sample] = np.arange(1, scale, dtype=np.int32)
    mod1 = sample.compress(is_mod1)
    mod2 = sample.compress(~is_mod1)

    mod0_keys = np.sort(text[mod1 - 1] * scale + np.flatnonzero(is_mod1))
    mod0 = sample[mod0_keys % scale] - 1
    if sample[0] == size:
        sample, mod1 = sample[1:], mod1[1:]

    mod0_slots = np.arange(len(mod0))
    mod0_slots += np.searchsorted(text[mod1] * scale + rank[mod1 + 1], mod0_keys + 1)
    mod0_slots += np.searchsorted(
        pairs[mod2] * scale + rank[mod2 + 2], pairs[mod0] * scale + rank[mod0 + 2]
    )
    merged = np.empty(size, np.int64)
    is_sample_slot = np.ones(size, bool)
    is_sample_slot[mod0_slots] = False
    merged[mod0_slots] = mod0
    merged[np.flatnonzero(is_sample_slot)] = sample
    return merged


def _fast_argsort(keys: np.ndarray) -> np.ndarray:
    """Like ``argsort``, but several times faster when a key and its index pack into one int64."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        return np.argsort(keys)
    return np.sort(keys << index_bits | np.arange(len(keys))) & (1 << index_bits) - 1
