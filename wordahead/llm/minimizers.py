"""Minimizers: hash keys that identical text windows always share and adjacent ones usually do."""

from collections.abc import Iterator

import numpy as np

from wordahead.llm.ragged import SubstringHashes, lengths_to_offsets, run_offsets

_POSITION_BITS = 24
WINDOWS_PER_BATCH = 1 << 15


def minimizer_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int, ngram_size: int
) -> Iterator[dict[str, np.ndarray]]:
    """Yield runs of consecutive windows in a text that share a minimizer (smallest-hash n-gram).

    Each run has its ``text`` index, the minimizer hash (``anchor``), the offsets of its ``first``
    and ``last`` window, and the minimizer's occurrence count (``places``). Texts are delimited by
    ``offsets`` and processed in blocks, so memory use does not depend on their length.
    """
    for start in range(0, len(data) - window_size + 1, WINDOWS_PER_BATCH):
        block = data[start : start + WINDOWS_PER_BATCH + window_size - 1]
        hashes = SubstringHashes(block).between(
            slice(len(block) - ngram_size + 1), slice(ngram_size, None)
        )
        # Pack the position into the low bits, so the minimum carries it and ties go to the leftmost.
        packed = hashes << _POSITION_BITS | np.arange(len(hashes), dtype=np.uint64)
        minima = _sliding_minimum(packed, window_size - ngram_size + 1)
        text_starts = offsets[
            slice(*np.searchsorted(offsets, [start, start + len(minima)]))
        ]
        boundaries = np.union1d(run_offsets(minima), text_starts - start)
        text_idx = np.searchsorted(offsets, boundaries[:-1] + start, side="right") - 1
        first = boundaries[:-1] + start - offsets[text_idx]
        last = (
            np.minimum(boundaries[1:] + start - 1, offsets[text_idx + 1] - window_size)
            - offsets[text_idx]
        )
        anchor = hashes[minima[boundaries[:-1]] & ((1 << _POSITION_BITS) - 1)].view(
            np.int64
        )

        in_bounds = first <= last
        text_idx = text_idx[in_bounds]
        anchor = anchor[in_bounds]
        first = first[in_bounds]
        last = last[in_bounds]
        counts = np.diff(run_offsets(text_idx, anchor))
        run_starts = lengths_to_offsets(counts)[:-1]
        run_ends = lengths_to_offsets(counts)[1:] - 1
        yield {
            "text": text_idx[run_starts],
            "anchor": anchor[run_starts],
            "first": first[run_starts],
            "last": last[run_ends],
            "places": counts,
        }


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
