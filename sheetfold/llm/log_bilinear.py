"""Log-bilinear language model that predicts the next symbol from the previous two.

Each context embedding is multiplied by its position matrix, and the results are summed into a
predicted vector. A symbol's score is the dot product of that vector and its target embedding.
Training uses noise-contrastive estimation (NCE; Mnih and Teh, "A Fast and Simple Algorithm for
Training Neural Probabilistic Language Models", 2012).

Probabilities are factorised as P(class) * P(symbol | class). The factors are trained and normalised
separately, so the cost per token grows at most with the square root of the vocabulary size.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# End-of-text symbol, which also serves as the initial context of the next text.
BOUNDARY = 0

_NOISE_SAMPLES = 8
_GROUP = 16
_LEARNING_RATE = 0.2
_SCORES_PER_BATCH = 1 << 17
# Trailing columns of a weight row: the bias, then square roots of the vector and bias AdaGrad sums.
_BIAS, _VECTOR_ROOT, _BIAS_ROOT = -3, -2, -1


def get_context_symbols(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lag-1 and lag-2 symbols of complete texts, without crossing text boundaries."""
    prev1 = np.roll(symbols, 1)
    return prev1, np.where(prev1 == BOUNDARY, BOUNDARY, np.roll(symbols, 2))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(values, -30)))


def _sum_by_key(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique keys and the sum of the rows for each key."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    sums = np.array([np.bincount(inverse, column) for column in rows.T], np.float32)
    return unique_keys, sums.T


def _log_partition(
    predicted: np.ndarray, vectors: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Compute the log-sum-exp of all scores for each predicted vector."""
    sums = np.empty(len(predicted))
    exp_priors = np.exp(priors).astype(np.float32)
    batch_size = max(32, _SCORES_PER_BATCH // len(vectors))
    with np.errstate(all="ignore"):
        for start in range(0, len(predicted), batch_size):
            scores = predicted[start : start + batch_size] @ vectors.T
            sums[start : start + batch_size] = np.exp(scores, out=scores) @ exp_priors
        log_sums = np.log(sums)
    # Recompute in log space when a sum is close to float32 overflow or underflow.
    for i in np.flatnonzero(~(np.abs(log_sums) < 70)):
        log_sums[i] = np.logaddexp.reduce(vectors @ predicted[i] + priors)
    return log_sums


@dataclass(frozen=True)
class Classes:
    """Symbol classes: class ``i`` is ``bounds[i]:bounds[i + 1]``; ``of`` maps symbol to class."""

    of: np.ndarray
    bounds: np.ndarray

    @classmethod
    def balanced(cls, probs: np.ndarray) -> "Classes":
        """Balance classes by the sum of ``sqrt(probs)`` to minimise the mean cost per token."""
        sqrt_probs = np.sqrt(probs)
        buckets = np.append(0, np.cumsum(sqrt_probs)[:-1]).astype(np.int64)
        _, starts, class_ids = np.unique(
            buckets, return_index=True, return_inverse=True
        )
        return cls(
            class_ids.astype(np.min_scalar_type(len(starts))),
            np.append(starts, len(probs)),
        )

    def sort(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that sort the symbols by class, and the count for each class."""
        class_ids = self.of[symbols]
        counts = np.bincount(class_ids, minlength=len(self.bounds) - 1)
        return np.argsort(class_ids, kind="stable"), counts


@dataclass
class LogBilinear:
    """Trainable model holding the ``noise`` distribution, its CDF and all weights in ``state``.

    ``state`` has one row per target symbol, class, context symbol and position matrix row. Updates
    are sparse: a step touches only the rows of the symbols it uses. Scores are relative to the
    noise distribution, so an untrained model is a unigram model.
    """

    noise: np.ndarray
    cumulative: np.ndarray
    classes: Classes
    width: int
    state: np.ndarray

    @classmethod
    def untrained(cls, noise: np.ndarray, width: int, seed: int) -> "LogBilinear":
        """Initialise a model with small random embeddings of dimension ``width``."""
        classes = Classes.balanced(noise)
        n_rows = 2 * len(noise) + len(classes.bounds) - 1 + 2 * width
        state = np.zeros((n_rows, width - _BIAS), np.float32)
        state[:, _VECTOR_ROOT:] = 1
        model = cls(noise, np.append(0, np.cumsum(noise)), classes, width, state)
        _, _, embeddings, positions = model._parts()
        shape = (len(noise), width)
        embeddings[:, :width] = 0.1 * np.random.default_rng(seed).standard_normal(
            shape, np.float32
        )
        positions[:, :width] = np.tile(np.eye(width), (2, 1))
        return model

    def _parts(self) -> list[np.ndarray]:
        """Split ``state`` into views of targets, classes, context embeddings and positions."""
        sizes = [len(self.noise), len(self.classes.bounds) - 1, len(self.noise)]
        return np.split(self.state, np.cumsum(sizes))

    def _ascend(self, weights: np.ndarray, indices: np.ndarray, grad: np.ndarray):
        """Apply an AdaGrad step at unique ``indices``. An extra ``grad`` column is for the bias."""
        rows = weights.take(indices, axis=0)
        vector_grad = grad[:, : self.width]
        mean_squares = np.einsum("ij,ij->i", vector_grad, vector_grad) / self.width
        rows[:, _VECTOR_ROOT] = np.sqrt(rows[:, _VECTOR_ROOT] ** 2 + mean_squares)
        rows[:, :_BIAS] += vector_grad * (_LEARNING_RATE / rows[:, _VECTOR_ROOT, None])
        if grad.shape[1] > self.width:
            rows[:, _BIAS_ROOT] = np.sqrt(rows[:, _BIAS_ROOT] ** 2 + grad[:, -1] ** 2)
            rows[:, _BIAS] += _LEARNING_RATE * grad[:, -1] / rows[:, _BIAS_ROOT]
        weights[indices] = rows

    def _contrast(
        self,
        weights: np.ndarray,
        predicted: np.ndarray,
        pos_ids: np.ndarray,
        noise_probs: np.ndarray,
        neg_ids: np.ndarray,
        slots: np.ndarray,
    ) -> np.ndarray:
        """Apply an NCE update to ``weights`` and return the gradient with respect to ``predicted``.

        Each row of ``neg_ids`` holds the negative samples shared by a group of consecutive
        ``slots``, so they are scored with one matrix product. Unused slots are zero-padded and add
        no gradient. With few candidates, negative samples often match the positive; these
        accidental hits are replaced by their expectation under ``noise_probs`` to reduce variance.
        """
        inputs = np.column_stack([predicted, np.ones(len(pos_ids), np.float32)])
        padded = np.zeros((len(neg_ids) * _GROUP, self.width + 1), np.float32)
        padded[slots] = inputs
        grouped = padded.reshape(len(neg_ids), _GROUP, -1)
        pos_rows, neg_rows = (
            weights.take(ids, axis=0)[..., :_VECTOR_ROOT] for ids in (pos_ids, neg_ids)
        )
        log_odds = np.float32(np.log(_NOISE_SAMPLES))
        pos_grad = _sigmoid(log_odds - np.einsum("ij,ij->i", inputs, pos_rows))[:, None]
        neg_grad = -_sigmoid(grouped @ neg_rows.mT - log_odds)
        padded_pos_ids = np.full(len(padded), -1)
        padded_pos_ids[slots] = pos_ids
        neg_grad *= padded_pos_ids.reshape(-1, _GROUP, 1) != neg_ids[:, None]
        pos_grad -= np.float32(_NOISE_SAMPLES * noise_probs[:, None]) * (1 - pos_grad)

        grads = np.concatenate(
            [pos_grad * inputs, (neg_grad.mT @ grouped).reshape(neg_ids.size, -1)]
        )
        self._ascend(weights, *_sum_by_key(np.append(pos_ids, neg_ids), grads))
        neg_input_grad = (neg_grad @ neg_rows).reshape(padded.shape).take(slots, axis=0)
        return (pos_grad * pos_rows + neg_input_grad)[:, : self.width]

    def learn(
        self,
        prev1: np.ndarray,
        prev2: np.ndarray,
        symbols: np.ndarray,
        rng: np.random.Generator,
    ):
        """Run one NCE training step for the class and within-class predictions."""
        targets, class_targets, embeddings, positions = self._parts()
        batch_size = len(symbols)
        bounds = self.classes.bounds
        cdf = self.cumulative[bounds]
        context = np.column_stack([prev1, prev2]).ravel()
        embedded = embeddings.take(context, axis=0)[:, :_BIAS].reshape(batch_size, -1)
        predicted = embedded @ positions[:, :_BIAS]

        neg_ids = np.searchsorted(
            cdf[1:-1], rng.random((-(-batch_size // _GROUP), _NOISE_SAMPLES))
        )
        slots = np.arange(batch_size)
        class_ids = self.classes.of[symbols]
        noise_probs = np.diff(cdf)[class_ids]
        grad = self._contrast(
            class_targets, predicted, class_ids, noise_probs, neg_ids, slots
        )

        # Within-class step: each group holds examples of one class and samples negatives from it.
        order, counts = self.classes.sort(symbols)
        n_groups = -(-counts // _GROUP)
        padding = n_groups * _GROUP - counts
        slots[order] = np.arange(batch_size) + np.repeat(
            np.cumsum(padding) - padding, counts
        )
        group_class = np.repeat(np.arange(len(counts)), n_groups)[:, None]
        draws = rng.uniform(
            cdf[group_class], cdf[group_class + 1], (len(group_class), _NOISE_SAMPLES)
        )
        neg_ids = np.searchsorted(self.cumulative[1:-1], draws, side="right")
        noise_probs = self.noise[symbols] / noise_probs
        grad += self._contrast(targets, predicted, symbols, noise_probs, neg_ids, slots)

        embedding_grad = (grad @ positions[:, :_BIAS].T).reshape(-1, self.width)
        self._ascend(embeddings, *_sum_by_key(context, embedding_grad))
        self._ascend(
            positions, np.arange(len(positions)), embedded.T @ grad / batch_size
        )

    def normalised(self) -> "NormalisedModel":
        """Export the weights for scoring, with the log noise probabilities added to the biases."""
        parts = self._parts()
        class_noise = np.add.reduceat(self.noise, self.classes.bounds[:-1])
        return NormalisedModel(
            self.classes,
            *[part[:, :_BIAS].copy() for part in parts],
            np.log(self.noise) + parts[0][:, _BIAS],
            np.log(class_noise) + parts[1][:, _BIAS],
        )


@dataclass(frozen=True)
class NormalisedModel:
    """A trained model whose probabilities sum to 1 in every context."""

    classes: Classes
    targets: np.ndarray
    class_targets: np.ndarray
    embeddings: np.ndarray
    positions: np.ndarray
    priors: np.ndarray
    class_priors: np.ndarray

    def log10(
        self, prev1: np.ndarray, prev2: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the base-10 log-probability of each symbol given its context.

        Normalisation is exact, both over all classes and within the symbol's class.
        """
        embedded = self.embeddings.take(np.column_stack([prev1, prev2]), axis=0)
        predicted = embedded.reshape(-1, len(self.positions)) @ self.positions
        class_ids = self.classes.of[symbols]
        vectors = self.targets.take(symbols, axis=0) + self.class_targets.take(
            class_ids, axis=0
        )
        log_probs = self.priors[symbols] + self.class_priors[class_ids]
        log_probs += np.einsum("ij,ij->i", predicted, vectors)
        log_probs -= _log_partition(predicted, self.class_targets, self.class_priors)

        order, counts = self.classes.sort(symbols)
        indices_by_class = np.split(order, np.cumsum(counts)[:-1])
        for indices, (start, stop) in zip(
            indices_by_class, pairwise(self.classes.bounds)
        ):
            member_weights = self.targets[start:stop], self.priors[start:stop]
            log_probs[indices] -= _log_partition(
                predicted.take(indices, axis=0), *member_weights
            )
        return log_probs / np.log(10)
