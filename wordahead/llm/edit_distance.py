"""Vectorised bounded edit distance for pairs of lines, using a banded bit-parallel algorithm."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordahead.llm.ragged import lengths_to_offsets, flatten_bytes

# A band of 2 * MAX_EDITS + 1 diagonals fits in one 64-bit word.
MAX_EDITS = 31
_COMPARISON_CHUNK_SIZE = 32
_PARITY_VARIANTS = 4


class CodePointLines:
    """Valid UTF-8 lines stored as one flat array of code points."""

    def __init__(self, lines: pa.Array):
        text = flatten_bytes(lines)[0].tobytes().decode()
        self.codes = np.frombuffer(f"{text}\n".encode("utf-32-le"), "<u4")
        self.lengths = pc.utf8_length(lines).to_numpy().astype(np.int64)
        self.starts = lengths_to_offsets(self.lengths)[:-1]

    def bigram_parities(self, variant: int = 0) -> np.ndarray:
        """Return a 64-bit bigram parity signature per line. One edit flips at most four bits."""
        bits = np.uint64(1) << (self._bigram_hashes[:, variant] >> 2)
        prefix_xor = np.bitwise_xor.accumulate(bits, out=bits)
        return (
            prefix_xor[self.starts]
            ^ prefix_xor[self.starts + np.maximum(self.lengths - 1, 0)]
        )

    def possibly_within(
        self, left: np.ndarray, right: np.ndarray, max_edits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prefilter pairs by parity signature, without dropping any pair within ``max_edits``.

        All hash variants are checked, because near-duplicates differ in so few bigrams that a
        single variant gives many false positives.
        """
        for parities in self._parities:
            is_candidate = (
                np.bitwise_count(parities[left] ^ parities[right]) <= 4 * max_edits
            )
            left = left[is_candidate]
            right = right[is_candidate]
        return left, right

    def within(self, left: np.ndarray, right: np.ndarray, max_edits: int) -> np.ndarray:
        """Return whether the Levenshtein distance of each pair of lines is at most ``max_edits``."""
        a = self.starts[left]
        m = self.lengths[left]
        b = self.starts[right]
        n = self.lengths[right]
        prefix = self._agreement(a, b, np.minimum(m, n), 1)
        common = prefix + self._agreement(
            a + m - 1, b + n - 1, np.minimum(m, n) - prefix, -1
        )
        return (
            self._banded(a + prefix, m - common, b + prefix, n - common, max_edits)
            <= max_edits
        )

    @cached_property
    def _bigram_hashes(self) -> np.ndarray:
        """Four one-byte hashes, one per variant, of the bigram ending at each code point."""
        hashes = np.roll(self.codes, 1) * np.uint32(0x9E3779B1) + self.codes
        for multiplier in 0x85EBCA6B, 0xC2B2AE35:
            hashes *= np.uint32(multiplier)
            hashes ^= hashes >> 15
        return hashes.view(np.uint8).reshape(-1, _PARITY_VARIANTS)

    @cached_property
    def _parities(self) -> list[np.ndarray]:
        return [self.bigram_parities(variant) for variant in range(_PARITY_VARIANTS)]

    def _agreement(
        self, a: np.ndarray, b: np.ndarray, limits: np.ndarray, direction: int
    ) -> np.ndarray:
        """Count consecutive matching characters from ``a`` and ``b``, forwards or backwards."""
        matched = np.zeros(len(a), np.int64)
        pairs = np.arange(len(a))
        while len(pairs):
            offsets = direction * (
                matched[pairs, None] + np.arange(_COMPARISON_CHUNK_SIZE)
            )
            mismatches = self._at(a[pairs, None] + offsets) != self._at(
                b[pairs, None] + offsets
            )
            has_mismatch = mismatches.any(axis=1)
            matched[pairs] += np.where(
                has_mismatch, mismatches.argmax(axis=1), _COMPARISON_CHUNK_SIZE
            )
            pairs = pairs[~has_mismatch & (matched[pairs] < limits[pairs])]
        return np.minimum(matched, limits)

    def _banded(
        self, a: np.ndarray, m: np.ndarray, b: np.ndarray, n: np.ndarray, max_edits: int
    ) -> np.ndarray:
        """Compute edit distances between the ``m`` characters at ``a`` and the ``n`` at ``b``.

        Bit t of a word represents diagonal ``t - max_edits`` of the distance matrix (Hyyrö, 2003).
        ``vp``/``vn`` and ``hp``/``hn`` mark positive/negative vertical and horizontal deltas, and
        ``d0`` marks zero diagonal deltas. The distance is tracked along the last cell's diagonal.
        A pair exits early once it exceeds ``max_edits``, so results are exact only up to that bound.
        """
        diagonals = np.arange(-max_edits, max_edits + 1)
        bits = np.uint64(1) << np.arange(len(diagonals), dtype=np.uint64)
        distances = np.abs(m - n)
        pairs = np.arange(len(a))
        column = 0
        vp = np.full(len(a), ~bits[:max_edits].sum())
        vn = ~vp
        while (
            is_active := (column < n[pairs]) & (distances[pairs] <= max_edits)
        ).any():
            pairs = pairs[is_active]
            vp = vp[is_active]
            vn = vn[is_active]
            band = self._at(a[pairs, None] + column + diagonals)
            match_mask = (band == self._at(b[pairs, None] + column)) @ bits
            d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & bits.sum()
            hp, hn = vn | ~(d0 | vp), d0 & vp
            vp, vn = hn | ~(d0 >> 1 | hp), d0 >> 1 & hp
            distances[pairs] += d0 & bits[m[pairs] - n[pairs] + max_edits] == 0
            column += 1
        return distances

    def _at(self, indices: np.ndarray) -> np.ndarray:
        return self.codes.take(indices, mode="clip")
