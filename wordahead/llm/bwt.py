"""Per-shard Burrows-Wheeler transforms (BWTs) of strings, merged by interleave refinement.

Every string ends in a unique sentinel that sorts before all bytes, so no two suffixes are equal and
no common prefix extends past the end of a string.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from wordahead.llm.ragged import (
    lengths_to_offsets,
    segment_ids,
    run_offsets,
    run_start_mask,
)

_FIELD_BITS = 21
MAX_SHARD_SYMBOLS = 1 << _FIELD_BITS


@dataclass(frozen=True)
class Transform:
    """A shard's BWT: the byte before each sorted suffix, and the row of each string's sentinel."""

    last_column: np.ndarray
    mark_rows: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> "Transform":
        """Build the BWT of the strings in ``data`` delimited by ``offsets``."""
        sentinels = np.arange(len(offsets) - 1)
        symbols = np.insert(
            data.astype(np.int64) + len(sentinels), offsets[1:], sentinels
        )
        bwt = symbols[build_suffix_array(symbols) - 1]
        sentinel_rows = np.flatnonzero(bwt < len(sentinels))
        return cls(
            (bwt - len(sentinels)).astype(np.uint8),
            sentinel_rows[np.argsort(bwt[sentinel_rows])],
        )

    def first_column_and_successors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's first byte (-1 for a sentinel) and the row of the suffix after it."""
        symbols = self.last_column.astype(np.int16)
        symbols[self.mark_rows] = -1
        successors = np.argsort(symbols, kind="stable")
        first_column = symbols[successors]
        # A sentinel has no successor, so its row points to itself.
        successors[: len(self.mark_rows)] = np.arange(len(self.mark_rows))
        return first_column, successors


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Sort a shard's suffixes by prefix doubling. The last symbol must be unique."""
    if len(symbols) > MAX_SHARD_SYMBOLS:
        raise ValueError(
            f"a shard may hold {MAX_SHARD_SYMBOLS} symbols, not {len(symbols)}"
        )
    ranks = lengths_to_offsets(np.bincount(symbols))[symbols]
    tied, depth = np.arange(len(symbols)), 1
    while len(tied):
        rank_pairs = ranks[tied] << _FIELD_BITS | ranks.take(tied + depth, mode="clip")
        keys = np.sort(rank_pairs << _FIELD_BITS | tied)
        old_offsets = run_offsets(keys >> 2 * _FIELD_BITS)
        new_offsets = run_offsets(keys >> _FIELD_BITS)
        tied = keys & (MAX_SHARD_SYMBOLS - 1)
        sizes = np.diff(new_offsets)
        ranks[tied] += np.repeat(new_offsets[:-1], sizes) - np.repeat(
            old_offsets[:-1], np.diff(old_offsets)
        )
        tied = tied[np.repeat(sizes > 1, sizes)]
        depth = depth * 2
    suffix_array = np.empty_like(ranks)
    suffix_array[ranks] = np.arange(len(ranks))
    return suffix_array


class MergedIndex:
    """An index over several BWTs, with suffixes sorted by at least their first ``depth`` symbols.

    The merge uses only the BWTs, not the original text (Holt and McMillan, 2014). It maintains an
    interleave, which gives the merged order of the shards' rows, partitioned into blocks of rows
    that are still tied. Each pass refines both using the block that each row reaches after skipping
    the prefix already known to be equal, which doubles the sorted depth. Rows within a shard are
    always sorted, so a pass only has to merge these sorted runs.

    Rows and strings are numbered consecutively across shards.
    """

    def __init__(self, shards: Sequence[Transform], depth: int):
        first_columns, successors = zip(
            *(shard.first_column_and_successors() for shard in shards)
        )
        offsets = lengths_to_offsets([len(column) for column in first_columns])
        jump = np.concatenate(
            [rows + offset for rows, offset in zip(successors, offsets)]
        ).astype(np.int32)
        keys = np.concatenate(first_columns).astype(np.int64)
        self._is_mark = keys < 0
        keys[self._is_mark] = np.arange(-self._is_mark.sum(), 0)

        # Level i stores each row's block by its first 2**i symbols, and the row 2**i symbols ahead.
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.depth = depth
        while True:
            # NumPy's stable sort of 64-bit keys detects existing sorted runs and merges them.
            self.interleave = np.argsort(keys, kind="stable")
            blocks = np.empty(len(keys), np.int32)
            blocks[self.interleave] = np.cumsum(
                run_start_mask(keys[self.interleave]), dtype=np.int32
            )
            self._levels.append((blocks, jump))
            if 1 << len(self._levels) > 2 * depth - 1:
                break
            keys = blocks.astype(np.int64) << 32 | blocks.take(jump)
            jump = jump.take(jump)

    def common_prefixes(self) -> np.ndarray:
        """Return the longest common prefix (LCP) array of the merged rows, capped at ``depth``."""
        lcp = np.full(len(self.interleave), self.depth)
        block_starts = np.flatnonzero(
            run_start_mask(self._levels[-1][0][self.interleave])
        )[1:]
        prev_rows = self.interleave[block_starts - 1]
        curr_rows = self.interleave[block_starts]
        lengths = np.zeros(len(block_starts), np.int64)
        for level, (blocks, jump) in reversed(list(enumerate(self._levels[:-1]))):
            equal = np.flatnonzero(blocks.take(prev_rows) == blocks.take(curr_rows))
            prev_rows[equal], curr_rows[equal] = jump.take(prev_rows[equal]), jump.take(
                curr_rows[equal]
            )
            lengths[equal] += 1 << level
        lcp[0], lcp[block_starts] = 0, np.minimum(lengths, self.depth)
        return lcp

    def repeated_rows(self, string_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the string id and length of each suffix whose first ``depth`` symbols are repeated.

        ``string_counts`` holds the number of occurrences of each string. An interval of rows that
        share a ``depth``-symbol prefix is repeated if it accounts for at least two occurrences.
        """
        string_ids, lengths = (values[self.interleave] for values in self._locate())
        starts = np.flatnonzero(self.common_prefixes() < self.depth)
        occurrences = np.add.reduceat(string_counts[string_ids], starts)
        interval_ids = segment_ids(np.diff(starts, append=len(string_ids)))
        is_repeated = (occurrences[interval_ids] > 1) & (lengths >= self.depth)
        return string_ids[is_repeated], lengths[is_repeated]

    def _locate(self) -> tuple[np.ndarray, np.ndarray]:
        """Find each row's string id and suffix length by pointer jumping to its sentinel."""
        jump = self._levels[0][1].astype(np.int64)
        lengths = (~self._is_mark).astype(np.int32)
        while (increments := lengths.take(jump)).any():
            jump = jump.take(jump)
            lengths = lengths + increments
        return np.cumsum(self._is_mark).take(jump) - 1, lengths
