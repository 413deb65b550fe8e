"""A generalised additive model with pairwise interactions (Lou et al., 2013).

A row's log-odds are a sum of table lookups: one table per binned feature (main effects), and one
with coarser bins per selected feature pair (interactions). The tables are trained by cyclic
boosting, which updates each in turn with a scaled shallow tree fitted to the current residuals.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

BINS = 256
PAIR_BINS = 16
TREE_DEPTH = 2
LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class Term:
    """A lookup ``table`` with one axis per feature in ``features``, binned by ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(
        cls, features: tuple[int, ...], all_edges: Sequence[np.ndarray]
    ) -> "Term":
        edges = tuple(all_edges[feature] for feature in features)
        return cls(
            features, edges, np.zeros([len(bin_edges) + 1 for bin_edges in edges])
        )

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            edges.searchsorted(rows[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log-odds are the sum of ``intercept`` and ``terms``."""

    intercept: float
    terms: tuple[Term, ...] = ()

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of features."""
        log_odds = np.full(len(rows), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(rows))
        return _sigmoid(log_odds)


def fit_additive_model(
    rows: np.ndarray,
    labels: np.ndarray,
    pairs: int = 6,
    n_rounds: int = 60,
    step: float = 0.1,
) -> AdditiveModel:
    """Boost the main effects, then the ``pairs`` interactions that best explain the residuals.

    Unless ``labels`` contains both classes, the model predicts the smoothed positive rate.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if labels.all() or not labels.any():
        return AdditiveModel(intercept)
    log_odds = np.full(len(rows), intercept)

    def fit_tree(term: Term, cell_indices: np.ndarray) -> tuple[np.ndarray, float]:
        probs = _sigmoid(log_odds)
        residuals, hessians = (
            np.bincount(cell_indices, values, term.table.size).reshape(term.table.shape)
            for values in (labels - probs, probs * (1 - probs))
        )
        leaf_values = _fit_shallow_tree(residuals, hessians, TREE_DEPTH)
        return leaf_values, (leaf_values * residuals).sum()

    def boost(terms: Sequence[Term]) -> None:
        indexed_terms = [(term, term.cells(rows)) for term in terms]
        for term, cell_indices in indexed_terms * n_rounds:
            update = step * fit_tree(term, cell_indices)[0]
            term.table[:] += update
            log_odds[:] += update.take(cell_indices)

    features = range(rows.shape[1])
    main_edges, pair_edges = (
        [_quantile_bin_edges(column, n_bins) for column in rows.T]
        for n_bins in (BINS, PAIR_BINS)
    )
    main_effects = [Term.blank((feature,), main_edges) for feature in features]
    boost(main_effects)
    candidates = [Term.blank(pair, pair_edges) for pair in combinations(features, 2)]
    candidates.sort(key=lambda term: -fit_tree(term, term.cells(rows))[1])
    boost(candidates[:pairs])
    return AdditiveModel(intercept, (*main_effects, *candidates[:pairs]))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _quantile_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return roughly equal-frequency bin edges, each midway between two observed values."""
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.arange(1, n_bins) / n_bins, method="lower")
    lower_indices = np.unique(
        np.minimum(distinct.searchsorted(quantiles), len(distinct) - 2)
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _fit_shallow_tree(
    residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> np.ndarray:
    """Fit a tree to per-cell sums and return each cell's leaf value (its Newton step)."""
    if depth == 0 or residuals.size == 1:
        return np.full(
            residuals.shape, residuals.sum() / (hessians.sum() + LEAF_PENALTY)
        )
    gains = [
        _split_gains(residuals, hessians, axis, depth > 1)
        for axis in range(residuals.ndim)
    ]
    axis = int(np.argmax([gain.max(initial=-1) for gain in gains]))
    split_indices = [int(gains[axis].argmax()) + 1]
    children = zip(
        np.split(residuals, split_indices, axis),
        np.split(hessians, split_indices, axis),
    )
    return np.concatenate(
        [_fit_shallow_tree(*child, depth - 1) for child in children], axis
    )


def _split_gains(
    residuals: np.ndarray, hessians: np.ndarray, axis: int, look_ahead: bool
) -> np.ndarray:
    """Return the gain of each candidate split along ``axis``.

    With ``look_ahead``, each child may also be split along the other axis. This is needed to detect
    pure interactions, for which no single split has any gain.
    """

    def gain(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + LEAF_PENALTY)

    def best_gain(child: np.ndarray) -> np.ndarray:
        total = child[..., -1:]
        return (gain(child) + gain(total - child) if look_ahead else gain(total)).max(
            axis=-1
        )

    histograms = np.stack([residuals, hessians]).swapaxes(1, axis + 1)
    sums = (
        histograms.reshape(2, residuals.shape[axis], -1).cumsum(axis=1).cumsum(axis=2)
    )
    return best_gain(sums[:, :-1]) + best_gain(sums[:, -1:] - sums[:, :-1])
