"""Backtracking byte-pair encoding (BPE), which avoids a priority queue over the text.

A sequence of pieces is the BPE encoding if and only if re-encoding each adjacent pair from its
characters yields the same two pieces. The encoder therefore picks the longest piece compatible
with the previous one, and backtracks when there is none.
"""

from collections.abc import Callable, Hashable, Mapping
from math import inf

from ahocorasick import Automaton

_PAIR_CACHE_SIZE = 1 << 18


class BoundedCache(dict):
    """A cache that computes missing values and evicts all entries once it reaches ``size``.

    Unlike LRU cache entries, these add little overhead to the garbage collection that a Python
    worker runs after every task.
    """

    def __init__(self, compute: Callable, size: int) -> None:
        self._compute, self._size = compute, size

    def __missing__(self, key: Hashable) -> object:
        if len(self) >= self._size:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class BacktrackingEncoder:
    """Tokenizes text into the pieces in ``scores``, falling back to single characters."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._scores = scores
        self._compatible = BoundedCache(self._merge_as_a_pair, _PAIR_CACHE_SIZE)
        reachable = {piece for piece in scores if self._merge(piece) == [piece]}
        self._automaton = Automaton()
        for piece in reachable:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._shorter = {
            piece: next(
                (
                    piece[:end]
                    for end in range(len(piece) - 1, 1, -1)
                    if piece[:end] in reachable
                ),
                piece[0],
            )
            for piece in reachable
            if len(piece) > 1
        }

    def split(self, text: str) -> list[str]:
        longest_matches = list(text)
        for last_index, piece in self._automaton.iter(text):
            longest_matches[last_index + 1 - len(piece)] = piece

        # Bitset of positions that have been ruled out as piece boundaries.
        invalid_ends = bytearray(len(text) // 8 + 1)
        pieces: list[str] = []
        position = 0
        piece = longest_matches[0] if text else None
        while position < len(text):
            if piece is None:
                invalid_ends[position >> 3] |= 1 << (position & 7)
                position -= len(pieces[-1])
                piece = self._shorter.get(pieces.pop())
                continue
            end = position + len(piece)
            if invalid_ends[end >> 3] >> (end & 7) & 1 or (
                pieces and not self._compatible[pieces[-1], piece]
            ):
                piece = self._shorter.get(piece)
            else:
                pieces.append(piece)
                position = end
                piece = longest_matches[end] if end < len(text) else None
        return pieces

    def _merge_as_a_pair(self, pair: tuple[str, str]) -> bool:
        return self._merge("".join(pair)) == list(pair)

    def _merge(self, text: str) -> list[str]:
        """Merge the highest-scoring adjacent pair, leftmost on ties, until no merge applies."""
        get_score, parts = self._scores.get, list(text)
        pair_scores = [get_score(text[i : i + 2], -inf) for i in range(len(text) - 1)]
        while pair_scores and (best_score := max(pair_scores)) > -inf:
            i = pair_scores.index(best_score)
            parts[i] += parts.pop(i + 1)
            del pair_scores[i]
            if i:
                pair_scores[i - 1] = get_score(parts[i - 1] + parts[i], -inf)
            if i < len(pair_scores):
                pair_scores[i] = get_score(parts[i] + parts[i + 1], -inf)
        return parts
