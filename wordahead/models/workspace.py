"""Reusable scratch buffers, shared sequentially by the workers within a task."""

import math
from collections.abc import Sequence

import numpy as np

CACHE_LINE_BYTES = 64


class Workspace:
    """A pool of named buffers with a single dtype, reused across steps and workers.

    Freeing a large array returns its memory to the OS, which must map and zero the pages again on
    the next allocation. Workers that share a workspace must not use it concurrently.
    """

    def __init__(self, dtype: np.dtype):
        self._dtype = np.dtype(dtype)
        self._held = {}
        self._parts = {}

    def part(self, name: str) -> "Workspace":
        """Get or create a child workspace with its own namespace."""
        return self._parts.setdefault(name, Workspace(self._dtype))

    def array(self, name: str, shape: Sequence[int]) -> np.ndarray:
        """Return an uninitialized array, invalidating the previous one with the same name."""
        size = math.prod(shape)
        if name not in self._held or len(self._held[name]) < size:
            self._held[name] = self._aligned(size)
        return self._held[name][:size].reshape(shape)

    def copy(self, name: str, values: np.ndarray) -> np.ndarray:
        """Copy ``values`` into the named buffer and return it."""
        result = self.array(name, values.shape)
        result[...] = values
        return result

    def _aligned(self, size: int) -> np.ndarray:
        """Allocate a cache-line-aligned array, as SIMD instructions are slower across cache lines."""
        num_bytes = size * self._dtype.itemsize
        buffer = np.empty(num_bytes + CACHE_LINE_BYTES, np.uint8)
        offset = -buffer.ctypes.data % CACHE_LINE_BYTES
        return buffer[offset : offset + num_bytes].view(self._dtype)
