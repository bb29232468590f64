"""A generalised additive model with pairwise interactions (Lou et al., 2013).

A row's log-odds are an intercept plus one lookup table entry per feature and per selected feature
pair. Each table is a sum of shallow trees, fitted by cyclic boosting on one term at a time.
"""

from dataclasses import dataclass
from itertools import combinations, product

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    cycles: int = 100
    learning_rate: float = 0.05
    bins: int = 64
    pairs: int = 10
    pair_cycles: int = 40
    pair_bins: int = 16
    # L2 regularisation added to each leaf's Hessian, which shrinks small leaves towards zero.
    ridge: float = 1.0


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds over the bins of one or two features."""

    features: tuple[int, ...]
    cuts: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(edges, rows[:, f])
            for f, edges in zip(self.features, self.cuts)
        ]
        return np.ravel_multi_index(bins, self.table.shape)

    def totals(self, cells: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(cells, values, self.table.size).reshape(self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...] = ()

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        config: BoostingConfig = BoostingConfig(),
    ) -> "AdditiveModel":
        """Fit to 0/1 labels. If either class is missing, the model predicts the smoothed base rate."""
        positives = labels.sum()
        intercept = float(np.log((positives + 1) / (len(labels) - positives + 1)))
        if positives in (0, len(labels)):
            return cls(intercept)
        booster = _Booster(rows, labels, np.full(len(rows), intercept), config)
        main_effects = _init_terms(rows, 1, config.bins)
        booster.boost(main_effects, config.cycles, depth=2)
        ranked_pairs = sorted(
            _init_terms(rows, 2, config.pair_bins), key=booster.gain, reverse=True
        )
        interactions = ranked_pairs[: config.pairs]
        booster.boost(interactions, config.pair_cycles, depth=1)
        return cls(intercept, (*main_effects, *interactions))

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(rows), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(rows))
        return _sigmoid(log_odds)


@dataclass
class _Booster:
    rows: np.ndarray
    labels: np.ndarray
    log_odds: np.ndarray
    settings: BoostingConfig

    def boost(self, terms: list[Term], cycles: int, depth: int) -> None:
        cells_by_term = [term.cells(self.rows) for term in terms]
        for _, (term, cells) in product(range(cycles), zip(terms, cells_by_term)):
            step = self.settings.learning_rate * self._tree(
                *self._histograms(term, cells), depth
            )
            term.table[...] += step
            self.log_odds += step.take(cells)

    def gain(self, term: Term) -> float:
        """Return the best gain on the current residuals from one split per feature of the term."""
        return self._gains(*self._histograms(term, term.cells(self.rows))).max()

    def _histograms(
        self, term: Term, cells: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sum the gradient and the negated Hessian of the log-likelihood in each cell."""
        probs = _sigmoid(self.log_odds)
        gradients = self.labels - probs
        hessians = probs * (1 - probs)
        return term.totals(cells, gradients), term.totals(cells, hessians)

    def _gains(self, gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        side_sums = zip(_split_sums(gradients), _split_sums(hessians))
        return sum(
            gradient**2 / (hessian + self.settings.ridge)
            for gradient, hessian in side_sums
        )

    def _tree(
        self, gradients: np.ndarray, hessians: np.ndarray, depth: int
    ) -> np.ndarray:
        """Fit a tree that splits every feature once per level and return its leaves' Newton steps."""
        steps = np.full(
            gradients.shape, gradients.sum() / (hessians.sum() + self.settings.ridge)
        )
        if depth and gradients.size > 1:
            best_split = np.unravel_index(
                self._gains(gradients, hessians).argmax(), gradients.shape
            )
            for leaf in product(
                *((slice(split + 1), slice(split + 1, None)) for split in best_split)
            ):
                steps[leaf] = self._tree(gradients[leaf], hessians[leaf], depth - 1)
        return steps


def _split_sums(values: np.ndarray) -> list[np.ndarray]:
    """Return the sums of both sides (1-D) or all four quadrants (2-D) for a split after each cell."""
    sides = [values]
    for axis in range(values.ndim):
        prefix_sums = [side.cumsum(axis) for side in sides]
        sides = prefix_sums + [side.take([-1], axis) - side for side in prefix_sums]
    return sides


def _init_terms(rows: np.ndarray, order: int, num_bins: int) -> list[Term]:
    edges = [_quantile_bin_edges(column, num_bins) for column in rows.T]
    return [
        Term(
            features,
            tuple(edges[f] for f in features),
            np.zeros([len(edges[f]) + 1 for f in features]),
        )
        for features in combinations(range(len(edges)), order)
    ]


def _quantile_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return edges for roughly equal-frequency bins, each midway between two observed values."""
    values, counts = np.unique(column, return_counts=True)
    boundaries = np.flatnonzero(
        np.diff((counts.cumsum() - counts / 2) * num_bins // len(column))
    )
    return (values[boundaries] + values[boundaries + 1]) / 2


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
