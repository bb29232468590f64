"""Vectorized byte-pair encoding (BPE) merges, applied in rounds over a flat array of symbols."""

from dataclasses import dataclass

import numpy as np

from wordahead.llm.ragged import segment_ids, run_offsets

_NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Merges:
    """BPE merge table: sorted pair keys, their ranks, and the merged symbol for each rank."""

    keys: np.ndarray
    ranks: np.ndarray
    results: np.ndarray

    @classmethod
    def of(cls, merges: list[tuple[int, int, int]]) -> "Merges":
        """Build the table from ``(left, right, merged)`` symbol triples in rank order."""
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        rank_by_symbol = {symbol: rank for rank, (*_, symbol) in enumerate(merges)}
        # This ordering makes it safe to merge all occurrences of a word's best pair in one round.
        if any(
            rank_by_symbol.get(s, -1) >= rank
            for rank, merge in enumerate(merges)
            for s in merge[:2]
        ):
            raise ValueError("a merge must rank after all merges that make its parts")
        keys = left << 32 | right
        order = np.argsort(keys)
        return cls(
            np.append(keys[order], np.iinfo(np.int64).max),
            np.append(order, _NO_MERGE),
            merged,
        )

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges to words of the given lengths and return the new symbols and lengths.

        Each round merges the lowest-rank pair of every word. Finished words are dropped from the
        working arrays, and only pairs that include a new symbol are looked up again.
        """
        word_ids = segment_ids(lengths)
        tokens = np.full(len(symbols), -1, np.int32)
        symbols, positions = symbols.astype(np.int64), np.arange(len(symbols))
        ranks = self._ranks_at(positions, symbols, word_ids)
        while len(symbols):
            offsets = run_offsets(word_ids[positions])
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            is_active = min_ranks != _NO_MERGE
            tokens[positions[~is_active]] = symbols[~is_active]
            merge_starts = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[merge_starts] = self.results[ranks[merge_starts]]
            ranks[merge_starts], is_active[merge_starts + 1] = -1, False
            symbols = symbols[is_active]
            positions = positions[is_active]
            ranks = ranks[is_active]
            is_new = ranks < 0
            stale = np.flatnonzero(is_new | np.roll(is_new, -1))
            ranks[stale] = self._ranks_at(stale, symbols, word_ids[positions])
        is_token = tokens >= 0
        return tokens[is_token], np.bincount(word_ids[is_token], minlength=len(lengths))

    def _ranks_at(
        self, left_idx: np.ndarray, symbols: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Look up the ranks of the pairs starting at ``left_idx`` by binary search."""
        right_idx = np.minimum(left_idx + 1, len(symbols) - 1)
        pair_keys = symbols[left_idx] << 32 | symbols[right_idx]
        slots = np.searchsorted(self.keys, pair_keys)
        is_pair = (right_idx > left_idx) & (word_ids[left_idx] == word_ids[right_idx])
        return np.where(
            is_pair & (self.keys[slots] == pair_keys), self.ranks[slots], _NO_MERGE
        )


def _drop_overlapping_pairs(starts: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (as in "aaaa"), starting from the left."""
    indices = np.arange(len(starts))
    offsets = run_offsets(starts - indices)
    return starts[(indices - np.repeat(offsets[:-1], np.diff(offsets))) % 2 == 0]
