"""Per-task cosine similarity search against one block of the embedding matrix.

All tokens are first scored in single precision. Candidates within the rounding error margin are
rescored in double precision, so results match a full double-precision search.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np

from wordahead.functions.batches import batch_slices, normalize_rows

# Compare cosines at nine decimals so rounding error cannot reorder vectors of equal direction.
ROUNDING_SCALE = 1e9
# Compares cosines at full precision, for use when tie order is unspecified.
FULL_PRECISION_SCALE = 2.0**100
# Cosine is undefined if either vector is zero. This sentinel ranks after all valid scores.
MISSING_SCORE = -2.0


class CosineBlock:
    """A block of embedding matrix rows, L2-normalized and sorted by token id.

    Queries must be unit or zero vectors. Each row of ``excluded_ids`` lists the tokens to skip for
    the corresponding query.
    """

    def __init__(self, token_ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(token_ids)
        self.token_ids = token_ids[order]
        self._units = normalize_rows(vectors[order])
        self._is_zero = ~self._units.any(axis=1)
        # Error margin: over twice the worst-case error of a float32 dot product of unit vectors.
        self._doubt = (vectors.shape[1] + 8) * float(np.finfo(np.float32).eps)

    def __len__(self) -> int:
        return len(self.token_ids)

    def candidates(
        self,
        queries: np.ndarray,
        top_k: np.ndarray,
        excluded_ids: np.ndarray | None = None,
        min_cosines: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, token ids and cosines for a small superset of each query's top k.

        For a query that already has enough hits, pass its lowest cosine in ``min_cosines``.
        """
        hits = []
        for batch, approx_scores in self._screen(queries, excluded_ids):
            batch_k = top_k[batch].clip(max=len(self))
            thresholds = np.full(
                len(approx_scores),
                np.nan if min_cosines is None else min_cosines[batch],
                np.float32,
            )
            is_unset = np.isnan(thresholds)
            if is_unset.any():
                unset_scores = (
                    approx_scores if is_unset.all() else approx_scores[is_unset]
                )
                thresholds[is_unset] = _nth_best_lower_bound(
                    unset_scores, batch_k[is_unset]
                ).clip(MISSING_SCORE)
            candidate_mask = approx_scores >= (thresholds - self._doubt)[:, None]
            if np.count_nonzero(candidate_mask) > 4 * (batch_k + 8).sum():
                self._break_ties(queries[batch], candidate_mask, batch_k.max())
            query_idx, token_idx = np.divmod(np.flatnonzero(candidate_mask), len(self))
            hits.append((query_idx + batch.start, token_idx))
        query_idx, token_idx = map(np.concatenate, zip(*hits))
        return (
            query_idx,
            self.token_ids[token_idx],
            self._cosines(queries, query_idx, token_idx),
        )

    def count_ahead(
        self,
        queries: np.ndarray,
        targets: np.ndarray,
        target_cosines: np.ndarray,
        excluded_ids: np.ndarray | None = None,
    ) -> np.ndarray:
        """Count the tokens that rank above each query's target."""
        counts = np.zeros(len(queries), np.int64)
        target_keys = quantize_cosines(target_cosines)
        for batch, approx_scores in self._screen(queries, excluded_ids):
            borderline_idx = []
            for row, scores in enumerate(approx_scores, batch.start):
                threshold = float(target_keys[row] / ROUNDING_SCALE)
                above_margin = scores > threshold + self._doubt
                counts[row] = np.count_nonzero(above_margin)
                borderline_idx.append(
                    ((scores >= threshold - self._doubt) ^ above_margin).nonzero()[0]
                )
            query_idx = np.repeat(
                np.arange(len(queries))[batch], list(map(len, borderline_idx))
            )
            token_idx = np.concatenate(borderline_idx)
            diffs = (
                quantize_cosines(self._cosines(queries, query_idx, token_idx))
                - target_keys[query_idx]
            )
            tokens = self.token_ids[token_idx]
            ranks_higher = np.where(
                tokens < targets[query_idx], diffs >= 0, diffs > 0
            ) & (tokens != targets[query_idx])
            np.add.at(counts, query_idx[ranks_higher], 1)
        return counts

    def describe(self, queries: np.ndarray) -> list[np.ndarray]:
        """Return the count, minimum, maximum, mean and variance of each query's cosines."""
        unit_vectors, mean, covariance = self._moments
        summary = np.full((4, len(queries)), np.nan)
        for batch in batch_slices(len(queries) if len(unit_vectors) else 0, len(self)):
            query_batch = queries[batch]
            cosines = query_batch @ unit_vectors.T
            variances = np.vecdot(query_batch @ covariance, query_batch)
            summary[:, batch] = (
                cosines.min(axis=1),
                cosines.max(axis=1),
                query_batch @ mean,
                variances,
            )
        summary[:, ~queries.any(axis=1)] = np.nan
        return [len(unit_vectors) * queries.any(axis=1), *summary.clip(-1, 1)]

    @cached_property
    def _rough_units(self) -> np.ndarray:
        return np.ascontiguousarray(self._units.T, np.float32)

    @cached_property
    def _moments(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        unit_vectors = self._units[~self._is_zero]
        mean = unit_vectors.sum(axis=0) / max(len(unit_vectors), 1)
        return (
            unit_vectors,
            mean,
            (unit_vectors - mean).T @ (unit_vectors - mean) / max(len(unit_vectors), 1),
        )

    def _screen(
        self, queries: np.ndarray, excluded_ids: np.ndarray | None
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each query batch's slice and its single-precision cosines with every token."""
        zero_token_idx = np.flatnonzero(self._is_zero)
        buffer = None
        # Below this batch size, reading the matrix would take longer than multiplying it.
        for batch in batch_slices(
            len(queries), len(self), at_least=2 * queries.shape[1] + 4
        ):
            query_batch = queries[batch].astype(np.float32)
            out = None if buffer is None else buffer[: len(query_batch)]
            buffer = np.matmul(query_batch, self._rough_units, out=out)
            buffer[:, zero_token_idx] = buffer[~query_batch.any(axis=1)] = MISSING_SCORE
            if excluded_ids is not None:
                token_idx = np.searchsorted(self.token_ids, excluded_ids[batch]).clip(
                    max=len(self) - 1
                )
                in_block = self.token_ids[token_idx] == excluded_ids[batch]
                buffer[np.nonzero(in_block)[0], token_idx[in_block]] = -np.inf
            yield batch, buffer

    def _break_ties(
        self, queries: np.ndarray, candidate_mask: np.ndarray, k: int
    ) -> None:
        """Prune ``candidate_mask`` in place to the exact top ``k`` in rows with too many ties."""
        tied_rows = np.flatnonzero(candidate_mask.sum(axis=1) > k)
        cosines = queries[tied_rows] @ self._units.T
        cosines[:, self._is_zero] = cosines[~queries[tied_rows].any(axis=1)] = (
            MISSING_SCORE
        )
        for row, exact_scores in zip(tied_rows, cosines):
            token_idx = np.flatnonzero(candidate_mask[row])
            candidate_mask[
                row,
                token_idx[
                    np.argsort(
                        -quantize_cosines(exact_scores[token_idx]), kind="stable"
                    )[k:]
                ],
            ] = False

    def _cosines(
        self, queries: np.ndarray, query_idx: np.ndarray, token_idx: np.ndarray
    ) -> np.ndarray:
        cosines = np.empty(len(query_idx))
        for batch in batch_slices(len(query_idx), queries.shape[1]):
            query_batch = queries[query_idx[batch]]
            dot_products = np.einsum(
                "nd,nd->n", query_batch, self._units[token_idx[batch]]
            ).clip(-1, 1)
            is_undefined = self._is_zero[token_idx[batch]] | ~query_batch.any(axis=1)
            cosines[batch] = np.where(is_undefined, np.nan, dot_products)
        return cosines


def quantize_cosines(cosines: np.ndarray, scale: float = ROUNDING_SCALE) -> np.ndarray:
    """Quantize cosines to integer-valued sort keys, treating NaN as ``MISSING_SCORE``."""
    return np.rint(np.where(np.isnan(cosines), MISSING_SCORE, cosines) * scale)


def rank_hits(
    query_idx: np.ndarray,
    token_ids: np.ndarray,
    cosines: np.ndarray,
    scale: float = ROUNDING_SCALE,
) -> np.ndarray:
    """Return each hit's 1-based rank within its query, by descending cosine, then lowest token id."""
    order = np.lexsort((token_ids, -quantize_cosines(cosines, scale), query_idx))
    ranks = np.empty(len(query_idx), np.int32)
    ranks[order] = np.arange(1, len(query_idx) + 1) - np.searchsorted(
        query_idx[order], query_idx[order]
    )
    return ranks


def _nth_best_lower_bound(scores: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Return a close lower bound on each row's n-th highest score: the n-th highest group maximum."""
    num_groups = max(16 * n.max(), int(4 * scores.shape[1] ** 0.5))
    if scores.shape[1] >= 2 * num_groups:
        truncated_width = scores.shape[1] // num_groups * num_groups
        scores = (
            scores[:, :truncated_width].reshape(len(scores), -1, num_groups).max(axis=1)
        )
    return np.sort(scores, axis=1)[np.arange(len(scores)), -n]
