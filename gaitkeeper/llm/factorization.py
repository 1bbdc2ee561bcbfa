"""A factorization machine for binary classification, where each sample is a set of features.

Each feature has a weight and a latent vector, and the interaction of two features is the dot
product of their vectors. All pairs are summed in linear time, as half the difference between the
square of the vectors' sum and the sum of their squares (Rendle, "Factorization machines", 2010).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NUM_FACTORS = 8
TRAINING_STEPS = 1_500
BATCH_SIZE = 256
WEIGHT_RATE, FACTOR_RATE = 1.0, 0.1
# L2 penalties (Gaussian prior precisions). Interactions are penalized more than linear weights.
WEIGHT_PENALTY, FACTOR_PENALTY = 0.1, 2.0


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters: a bias, plus a weight and a row of latent factors for each feature.

    Active features have the value 1, except for the last `shared` features. Those are L2-normalized
    per sample, so that their noise does not accumulate in samples with many features.
    """

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    shared: int = 0

    def probabilities(
        self, sample_ids: np.ndarray, feature_ids: np.ndarray, n_samples: int
    ) -> np.ndarray:
        """Return the probability of label 1 for each sample.

        The input is in sparse coordinate format: parallel arrays of sample and feature indices.
        """
        is_shared = feature_ids >= len(self.weights) - self.shared
        values = np.where(
            is_shared,
            _l2_scale_factors(np.bincount(sample_ids, is_shared, n_samples))[
                sample_ids
            ],
            1,
        )
        squared_norms = np.square(self.factors).sum(axis=1)
        feature_terms = values * (
            self.weights[feature_ids] - values * squared_norms[feature_ids] / 2
        )
        logits = self.bias + np.bincount(sample_ids, feature_terms, n_samples)
        for factor in self.factors.T:
            logits += (
                np.square(
                    np.bincount(sample_ids, values * factor[feature_ids], n_samples)
                )
                / 2
            )
        return _sigmoid(logits)

    def gradients(
        self, features: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the gradients of the mean logistic loss for the bias, weights and factors.

        `features` is a multi-hot matrix with one row per sample and one column per feature.
        """
        shared_start = [len(self.weights) - self.shared]
        blocks = np.hsplit(features.astype(np.float32), shared_start)
        # One matmul sums the factors, weights and squared norms. Norms scale by the squared value.
        squared_norms = np.square(self.factors).sum(axis=1)
        params = np.column_stack(
            (self.factors, self.weights, -squared_norms / 2)
        ).astype(np.float32)
        scale = _l2_scale_factors(blocks[1].sum(axis=1))[:, None].repeat(
            params.shape[1], axis=1
        )
        scale[:, -1] **= 2
        binary_params, shared_params = np.vsplit(params, shared_start)
        totals = blocks[0] @ binary_params + scale * (blocks[1] @ shared_params)
        factor_sums = totals[:, :-2]
        logits = (
            self.bias
            + totals[:, -2:].sum(axis=1)
            + np.square(factor_sums).sum(axis=1) / 2
        )

        logit_grads = (_sigmoid(logits) - labels) / len(labels)
        upstream_grads = np.column_stack(
            (logit_grads[:, None] * factor_sums, logit_grads, logit_grads)
        ).astype(np.float32)
        grads = np.hstack(
            (upstream_grads.T @ blocks[0], (scale * upstream_grads).T @ blocks[1])
        ).T
        factor_grads = grads[:, :-2] - grads[:, -1:] * self.factors
        return logit_grads.sum(keepdims=True), grads[:, -2], factor_grads


def fit_factorization_machine(
    samples: np.ndarray,
    labels: np.ndarray,
    n_features: int,
    n_factors: int = NUM_FACTORS,
    n_shared: int = 0,
) -> FactorizationMachine:
    """Fit with AdaGrad on seeded mini-batches. Rows of `samples` are packed, one bit per feature.

    With `n_factors=0` this is logistic regression. With no samples, every probability is 0.5.
    """
    rng = np.random.default_rng(0)
    prior_odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
    params = (
        np.log([prior_odds]),
        np.zeros(n_features),
        rng.normal(0, 0.01, (n_features, n_factors)),
    )
    model = FactorizationMachine(*params, n_shared)
    hyperparams = (
        (WEIGHT_RATE, 0.0),
        (WEIGHT_RATE, WEIGHT_PENALTY),
        (FACTOR_RATE, FACTOR_PENALTY),
    )
    accumulators = [np.full_like(param, 1e-8) for param in params]
    for _ in range(TRAINING_STEPS if len(labels) else 0):
        batch_indices = rng.integers(len(labels), size=BATCH_SIZE)
        features = np.unpackbits(samples[batch_indices], axis=1, count=n_features)
        grads = model.gradients(features, labels[batch_indices])
        for param, grad, accumulator, (learning_rate, penalty) in zip(
            params, grads, accumulators, hyperparams
        ):
            grad = grad + param * (penalty / len(labels))
            accumulator += np.square(grad)
            param -= learning_rate * grad / np.sqrt(accumulator)
    return model


def _l2_scale_factors(counts: np.ndarray) -> np.ndarray:
    return 1 / np.sqrt(np.maximum(counts, 1))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
