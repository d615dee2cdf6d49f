"""Sparse logistic regression on a bounded sample, used for each model in a classifier chain."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from assayline.llm.arrays import sizes_to_offsets

_NUM_SWEEPS = 60
_NEW_FEATURES_PER_SWEEP = 32


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 * (1 + np.tanh(0.5 * logits))


@dataclass(frozen=True)
class Presence:
    """A sparse binary matrix in COO format: ``height`` documents by ``width`` features (markers)."""

    documents: np.ndarray
    markers: np.ndarray
    height: int
    width: int

    def of_documents(self, row_mask: np.ndarray) -> "Presence":
        """Return the submatrix of the rows where ``row_mask`` is true."""
        entry_mask = row_mask[self.documents]
        row_indices = (np.cumsum(row_mask) - 1)[self.documents[entry_mask]]
        return Presence(
            row_indices, self.markers[entry_mask], int(row_mask.sum()), self.width
        )

    def per_marker(self, values: np.ndarray) -> np.ndarray:
        """For each feature, sum ``values`` over the documents that contain it."""
        return np.bincount(self.markers, values[self.documents], self.width)


@dataclass(frozen=True)
class LinearModel:
    """Logistic regression over binary features and probabilities from upstream classifiers."""

    bias: float
    weights: np.ndarray
    earlier_weights: np.ndarray

    @classmethod
    def fit(
        cls,
        features: Presence,
        upstream_probs: Sequence[np.ndarray],
        labels: np.ndarray,
        feature_mask: np.ndarray,
        l1_penalty: float = 0.5,
    ) -> "LinearModel":
        """Minimize L1-regularized log loss by coordinate descent.

        Only features in ``feature_mask`` are fitted. They join the active set a few at a time,
        largest absolute gradient first, so a word that merely co-occurs with a predictive
        feature is never needed and keeps a weight of 0.
        """
        rows_by_feature = features.documents[
            np.argsort(features.markers, kind="stable")
        ]
        offsets = sizes_to_offsets(
            np.bincount(features.markers, minlength=features.width)
        )
        weights = np.zeros(features.width)
        upstream_weights = np.zeros(len(upstream_probs))
        bias = float(np.log((labels.sum() + 0.01) / (len(labels) - labels.sum() + 1)))
        logits = np.full(len(labels), bias)

        def update_weight(weight: float, rows, values, penalty: float) -> float:
            """Return the weight after a soft-thresholded, clipped Newton step; update ``logits``."""
            probs = sigmoid(logits[rows])
            gradient = ((probs - labels[rows]) * values).sum()
            hessian = (probs * (1 - probs) * values**2).sum() + 1e-6
            target = weight - gradient / hessian
            target = np.sign(target) * max(abs(target) - penalty / hessian, 0)
            step = min(max(target - weight, -1), 1)
            logits[rows] += step * values
            return weight + step

        for _ in range(_NUM_SWEEPS):
            abs_gradients = (
                np.abs(features.per_marker(sigmoid(logits) - labels))
                * feature_mask
                * (weights == 0)
            )
            candidates = np.argsort(-abs_gradients, kind="stable")[
                :_NEW_FEATURES_PER_SWEEP
            ]
            for feature in (
                *np.flatnonzero(weights),
                *candidates[abs_gradients[candidates] > l1_penalty],
            ):
                rows = rows_by_feature[offsets[feature] : offsets[feature + 1]]
                weights[feature] = update_weight(
                    weights[feature], rows, 1.0, l1_penalty
                )
            for i, probs in enumerate(upstream_probs):
                upstream_weights[i] = update_weight(
                    upstream_weights[i], ..., probs, l1_penalty
                )
            bias = update_weight(bias, ..., 1.0, 0)
        return cls(bias, weights, upstream_weights)

    def predict(
        self, features: Presence, upstream_probs: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return the positive-class probability for each document."""
        logits = np.bincount(
            features.documents, self.weights[features.markers], features.height
        )
        return sigmoid(
            self.bias
            + logits
            + sum(map(np.multiply, self.earlier_weights, upstream_probs))
        )
