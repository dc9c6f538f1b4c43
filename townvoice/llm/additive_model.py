"""A generalised additive classifier with pairwise interactions (Lou et al., 2012 and 2013).

The log-odds are a sum of table lookups, with one table per feature and per selected feature pair.
Training uses cyclic gradient boosting: each table in turn is updated with a shallow tree scaled by
the learning rate.
"""

import json
from dataclasses import asdict, dataclass
from itertools import combinations

import numpy as np

# Added to each leaf's Hessian sum to shrink leaves with few samples towards zero.
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for model size and training."""

    bins: int = 256
    pair_bins: int = 32
    pairs: int = 8
    cycles: int = 60
    learning_rate: float = 0.05


@dataclass
class Term:
    """A log-odds lookup table for a feature or feature pair, with one axis per feature."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], all_edges: list[np.ndarray]) -> "Term":
        """Create a zero-initialised term over the bins of `features`."""
        edges = tuple(all_edges[feature] for feature in features)
        return cls(
            features,
            edges,
            np.zeros([len(feature_edges) + 1 for feature_edges in edges]),
        )

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened lookup table."""
        bin_indices = [
            np.searchsorted(e, values[:, f]) for f, e in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log-odds are an intercept plus the sum of its terms."""

    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each row of features."""
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(values)]
        return _logistic(log_odds)

    def to_json(self) -> str:
        """Serialise the model to JSON, for inspection or for scoring other corpora later."""
        return json.dumps(asdict(self), default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, text: str) -> "AdditiveModel":
        """Deserialise a model from the output of `to_json`."""
        model = json.loads(text)
        terms = (
            Term(
                tuple(t["features"]),
                tuple(map(np.array, t["edges"])),
                np.array(t["table"]),
            )
            for t in model["terms"]
        )
        return cls(model["intercept"], tuple(terms))


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges near the quantiles, each midway between two adjacent distinct values."""
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.arange(num_bins) / num_bins, method="lower")
    lower_indices = np.unique(np.searchsorted(distinct, quantiles))
    lower_indices = lower_indices[lower_indices + 1 < len(distinct)]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _derivatives(
    targets: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    probabilities = _logistic(log_odds)
    return targets - probabilities, probabilities * (1 - probabilities)


def _histogram(cells: np.ndarray, shape: tuple[int, ...], derivatives) -> np.ndarray:
    """Sum the residuals and Hessians per cell, stacked along a new first axis."""
    size = int(np.prod(shape))
    return np.stack(
        [np.bincount(cells, weights, size).reshape(shape) for weights in derivatives]
    )


def _leaf_score(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _L2_PENALTY)


def _split_scores(histogram: np.ndarray) -> np.ndarray:
    """Score the candidate split after each bin of the last axis."""
    left = np.cumsum(histogram, axis=-1)
    return _leaf_score(left) + _leaf_score(left[..., -1:] - left)


def _fit_stump(histogram: np.ndarray) -> np.ndarray:
    """Fit a decision stump on one feature and return the leaf value for each bin."""
    num_bins = histogram.shape[1]
    split = _split_scores(histogram).argmax() + 1 if num_bins else 0
    sums = np.column_stack(
        [histogram[:, :split].sum(axis=1), histogram[:, split:].sum(axis=1)]
    )
    return np.repeat(sums[0] / (sums[1] + _L2_PENALTY), [split, num_bins - split])


def _fit_feature_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit a depth-two tree on one feature and return the leaf value for each bin."""
    split = _split_scores(histogram).argmax() + 1
    return np.concatenate(
        [_fit_stump(histogram[:, :split]), _fit_stump(histogram[:, split:])]
    )


def _fit_pair_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit the best tree that splits on one feature, then the other; return its score and table."""

    def fit_rows_first(hist: np.ndarray) -> tuple[float, np.ndarray]:
        left = np.cumsum(hist, axis=1)
        right = left[:, -1:] - left
        scores = _split_scores(left).max(axis=1) + _split_scores(right).max(axis=1)
        best_row = scores.argmax()
        stumps = [_fit_stump(left[:, best_row]), _fit_stump(right[:, best_row])]
        return scores[best_row], np.repeat(
            stumps, [best_row + 1, len(scores) - best_row - 1], axis=0
        )

    score, table = fit_rows_first(histogram)
    transposed_score, transposed_table = fit_rows_first(histogram.swapaxes(1, 2))
    return (
        (score, table)
        if score >= transposed_score
        else (transposed_score, transposed_table.T)
    )


def fit_additive_model(
    values: np.ndarray, targets: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit a model to finite feature `values` and `targets` in [0, 1].

    Main effects are boosted first, followed by the feature pairs whose trees best explain the
    residuals. A model fitted on empty input always predicts a probability of 0.5.
    """
    intercept = float(np.log((targets.sum() + 1) / ((1 - targets).sum() + 1)))
    if not len(targets):
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(targets), intercept)

    def boost(terms: list[Term], fit_tree) -> None:
        term_cells = [(term, term.cells(values)) for term in terms]
        for _ in range(config.cycles):
            for term, cells in term_cells:
                histogram = _histogram(
                    cells, term.table.shape, _derivatives(targets, log_odds)
                )
                step = config.learning_rate * fit_tree(histogram)
                term.table += step
                log_odds[:] += step.ravel()[cells]

    features = range(values.shape[1])
    main_edges = [_bin_edges(column, config.bins) for column in values.T]
    main_effects = [Term.blank((feature,), main_edges) for feature in features]
    boost(main_effects, _fit_feature_tree)

    pair_edges = [_bin_edges(column, config.pair_bins) for column in values.T]
    bin_indices = [
        np.searchsorted(edges, column) for edges, column in zip(pair_edges, values.T)
    ]
    derivatives = _derivatives(targets, log_odds)

    def score_interaction(term: Term) -> float:
        cells = np.ravel_multi_index(
            [bin_indices[f] for f in term.features], term.table.shape
        )
        return _fit_pair_tree(_histogram(cells, term.table.shape, derivatives))[0]

    candidates = [Term.blank(pair, pair_edges) for pair in combinations(features, 2)]
    interactions = sorted(candidates, key=score_interaction, reverse=True)[
        : config.pairs
    ]
    boost(interactions, lambda histogram: _fit_pair_tree(histogram)[1])
    return AdditiveModel(intercept, (*main_effects, *interactions))
