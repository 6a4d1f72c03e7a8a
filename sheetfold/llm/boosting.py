"""Gradient-boosted trees for the logistic loss, with isotonic calibration."""

from dataclasses import dataclass

import numpy as np

_BINS = 64
_DEPTH = 3
_LEARNING_RATE = 0.2
_L2_PENALTY = 2.0
# Minimum Hessian sum on each side of a split, so that no leaf overfits one mislabeled example.
_MIN_HESSIAN = 0.25
_FEATURE_FRACTION = 0.5


def _compute_split_thresholds(values: np.ndarray) -> np.ndarray:
    """Return up to ``_BINS - 1`` thresholds, each midway between two adjacent feature values."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(midpoints) < _BINS:
        return midpoints
    return midpoints[np.linspace(0, len(midpoints) - 1, _BINS - 1).astype(int)]


def _find_best_splits(
    bins: np.ndarray,
    node_ids: np.ndarray,
    num_nodes: int,
    grad_hess: tuple[np.ndarray, ...],
    rising: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best feature (a row of ``bins``) and the highest bin to send left.

    The last bin is returned if no split has positive gain. ``grad_hess`` holds each example's
    negative gradient and Hessian.
    """

    def build_cumulative_histogram(weights: np.ndarray) -> np.ndarray:
        sums = [
            np.bincount(node_ids * _BINS + row, weights, num_nodes * _BINS)
            for row in bins
        ]
        return np.reshape(sums, (-1, num_nodes, _BINS)).swapaxes(0, 1).cumsum(axis=2)

    def score_leaf(gradient_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return gradient_sum**2 / (hessian_sum + _L2_PENALTY)

    left = np.stack([build_cumulative_histogram(weights) for weights in grad_hess])
    right = left[..., -1:] - left
    allowed = np.minimum(left[1], right[1]) >= _MIN_HESSIAN
    if rising:
        allowed &= right[0] * left[1] > left[0] * right[1]
    gain = (
        allowed * (score_leaf(*left) + score_leaf(*right) - score_leaf(*(left + right)))
    ).reshape(num_nodes, -1)
    best_features, split_bins = np.divmod(gain.argmax(axis=1), _BINS)
    return best_features, np.where(gain.max(axis=1) > 0, split_bins, _BINS - 1)


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in heap order. A row goes right if its feature exceeds the threshold."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        trees: int,
        seed: int = 0,
        rising: bool = False,
    ) -> "BoostedTrees":
        """Fit histogram-based trees by Newton boosting, sampling half of the features per tree.

        ``rising`` applies a monotonic constraint to each split: higher feature values must raise
        the odds. On small training sets, this rules out half of the spurious patterns.
        """
        edges = np.full((rows.shape[1], _BINS), np.inf)
        for feature_edges, values in zip(edges, rows.T):
            candidates = _compute_split_thresholds(values)
            feature_edges[: len(candidates)] = candidates
        bins = np.stack(
            [
                np.searchsorted(feature_edges, values)
                for feature_edges, values in zip(edges, rows.T)
            ]
        )

        num_splits = 2**_DEPTH - 1
        base = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        shape = (trees, num_splits)
        model = cls(
            base,
            np.zeros(shape, int),
            np.zeros(shape),
            np.zeros((trees, num_splits + 1)),
        )
        margins = np.full(len(rows), base)
        row_indices = np.arange(len(rows))
        rng = np.random.default_rng(seed)
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            probabilities = 1 / (1 + np.exp(-margins))
            grad_hess = labels - probabilities, probabilities * (1 - probabilities)
            sampled = rng.permutation(len(bins))[
                : max(1, round(_FEATURE_FRACTION * len(bins)))
            ]
            node_ids = np.zeros(len(rows), int)
            for num_nodes in 2 ** np.arange(_DEPTH):
                best_features, split_bins = _find_best_splits(
                    bins[sampled], node_ids, num_nodes, grad_hess, rising
                )
                split_features = sampled[best_features]
                level = slice(num_nodes - 1, 2 * num_nodes - 1)
                features[level], thresholds[level] = (
                    split_features,
                    edges[split_features, split_bins],
                )
                node_ids = 2 * node_ids + (
                    bins[split_features[node_ids], row_indices] > split_bins[node_ids]
                )
            gradient_sums, hessian_sums = (
                np.bincount(node_ids, weights, len(leaves)) for weights in grad_hess
            )
            leaves[:] = _LEARNING_RATE * gradient_sums / (hessian_sums + _L2_PENALTY)
            margins += leaves[node_ids]
        return model

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Predict the uncalibrated log-odds of each row."""
        log_odds = np.full(len(rows), self.base)
        row_indices = np.arange(len(rows))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node_ids = np.zeros(len(rows), int)
            for _ in range(_DEPTH):
                node_ids = (
                    2 * node_ids
                    + 1
                    + (rows[row_indices, features[node_ids]] > thresholds[node_ids])
                )
            log_odds += leaves[node_ids - len(features)]
        return log_odds


def fit_isotonic_regression(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm and return each pool's mean margin and label."""
    distinct, codes, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    pools = []
    for count, positives, margin_sum in zip(
        counts, np.bincount(codes, labels), distinct * counts
    ):
        while pools and pools[-1][1] * count >= positives * pools[-1][0]:
            prev = pools.pop()
            count = count + prev[0]
            positives = positives + prev[1]
            margin_sum = margin_sum + prev[2]
        pools.append((count, positives, margin_sum))
    counts, positives, margin_sums = np.transpose(pools or [(1, 0.0, 0.0)])
    return margin_sums / counts, positives / counts


@dataclass(frozen=True)
class CalibratedTrees:
    """Boosted trees with isotonic calibration from margins to observed positive rates."""

    trees: BoostedTrees
    steps: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(
        cls, rows: np.ndarray, labels: np.ndarray, folds: np.ndarray, **options
    ) -> "CalibratedTrees":
        """Fit on all rows and calibrate on out-of-fold margins."""
        oof_margins = np.zeros(len(rows))
        for fold in np.unique(folds):
            held_out = folds == fold
            oof_margins[held_out] = BoostedTrees.fit(
                rows[~held_out], labels[~held_out], **options
            ).margins(rows[held_out])
        return cls(
            BoostedTrees.fit(rows, labels, **options),
            fit_isotonic_regression(oof_margins, labels),
        )

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict each row's positive-class probability, or 0 if the training set was empty."""
        return np.interp(self.trees.margins(rows), *self.steps)
