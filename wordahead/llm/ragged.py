"""Helpers for ragged arrays: variable-length sequences stored contiguously in one NumPy array."""

from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15
_DEFAULT_POWER_TABLE_SIZE = 1 << 19


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array that has no nulls."""
    is_large = values.type in (pa.large_binary(), pa.large_string())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64 if is_large else np.int32)
    offsets = offsets[values.offset : values.offset + len(values) + 1].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array without copying ``data``. The inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first element and wherever any key changes."""
    mask = np.zeros(len(keys[0]), bool)
    mask[:1] = True
    for key in keys:
        mask[1:] |= key[1:] != key[:-1]
    return mask


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal keys."""
    return np.append(np.flatnonzero(run_start_mask(*keys)), len(keys[0]))


def slice_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split items into slices whose total weight exceeds ``limit`` by at most their last item."""
    offsets = run_offsets(lengths_to_offsets(weights)[:-1] // limit)
    return [slice(start, end) for start, end in pairwise(offsets.tolist())]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash finalizer to uint64 values so that all their bits look random."""
    mixed = (values ^ (values >> 31)) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> 29)


class SubstringHashes:
    """Polynomial substring hashes from prefix sums. May collide, so use only to find candidates."""

    def __init__(self, symbols: np.ndarray):
        powers, self._inverses = _hash_base_powers(
            max(len(symbols) + 1, _DEFAULT_POWER_TABLE_SIZE)
        )
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * powers[: len(symbols)], out=self._sums[1:])

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])


@lru_cache(maxsize=1)
def _hash_base_powers(count: int) -> tuple[np.ndarray, ...]:
    bases = _HASH_BASE, pow(_HASH_BASE, -1, 1 << 64)
    return tuple(np.cumprod(np.full(count, base, np.uint64)) for base in bases)
