"""Fit a sparse noisy-OR model for multiple-instance learning, where only bags have labels.

The model works with hazards, -log(1 - probability), because the noisy-OR of probabilities corresponds
to the sum of their hazards. An instance's probability is a logistic function of its summed feature
weights. The prior odds are divided by the bag size, so large bags are not biased toward a positive label.
"""

import heapq
import math
from typing import NamedTuple

import numpy as np

_BAG_LOG_ODDS = -5.0
# Candidate weights: zero, moderate values for ambiguous features, and values that make a bag of any size positive.
_WEIGHT_GRID = np.array([0, *np.arange(3, 12, 0.5), 12, 14, 17, 22])
_LEAK_HAZARDS = np.geomspace(1e-4, math.log(2), 64)
# Minimum log-likelihood gain per feature. Smaller gains can come from a rare word that two positive bags share by chance.
_FEATURE_PENALTY = 7.0
_MAX_SWEEPS = 8


def hazard(evidence: np.ndarray | float, bag_size: np.ndarray | int) -> np.ndarray:
    """Return the hazard of instances whose weights sum to `evidence`, or 0 if there is no evidence."""
    prior = _BAG_LOG_ODDS - np.log(bag_size)
    return np.maximum(np.logaddexp(0, prior + evidence) - np.logaddexp(0, prior), 0)


class _Occurrences(NamedTuple):
    """Inverted index entry for one feature: its count per instance and the start offset of each bag's instances."""

    instances: np.ndarray
    counts: np.ndarray
    bag_sizes: np.ndarray
    bags: np.ndarray
    bag_starts: np.ndarray


class NoisyOrFit:
    """Coordinate ascent on the likelihood of the bag labels, with an L0 penalty on the weights.

    The likelihood is flat around weight 0, where gradient methods would stall, so each step runs a grid
    search over one feature's weight. Features are added greedily by gain, with ties going to the lowest index.
    """

    def __init__(
        self,
        labels: np.ndarray,
        bag_sizes: np.ndarray,
        bag_ids: np.ndarray,
        instances_by_feature: list[np.ndarray],
    ):
        """`labels` and `bag_sizes` are per bag, `bag_ids` per instance; `instances_by_feature` lists an instance per occurrence."""
        self._labels = labels
        self._occurrences = []
        for instances in instances_by_feature:
            distinct, counts = np.unique(instances, return_counts=True)
            bags = bag_ids[distinct]
            self._occurrences.append(
                _Occurrences(
                    distinct,
                    counts,
                    bag_sizes[bags],
                    *np.unique(bags, return_index=True)
                )
            )
        self._evidence = np.zeros(len(bag_ids))
        self._bag_hazards = np.zeros(len(labels))
        self.weights = np.zeros(len(instances_by_feature))
        self.leak_hazard = self._best_leak()

    def run(self) -> None:
        """Select features, then refit the leak and the weights.

        The leak stays at the base rate during selection, so the last unexplained bags cannot introduce spurious features.
        """
        for _ in range(_MAX_SWEEPS):
            was_active = self.weights > 0
            self._add_features()
            self._refit(_FEATURE_PENALTY)
            if np.array_equal(was_active, self.weights > 0):
                break
        self.leak_hazard = self._best_leak()
        self._refit(0)

    def best_weight(self, feature: int) -> tuple[float, float]:
        """Return the best log-likelihood gain over weight 0 and the weight achieving it, with other weights fixed."""
        bags = self._occurrences[feature].bags
        hazards = np.maximum(
            self._bag_hazards[bags] + self._change(feature, _WEIGHT_GRID[:, None]), 0
        )
        likelihoods = _log_likelihood(self.leak_hazard + hazards, self._labels[bags])
        return (
            round(likelihoods.max() - likelihoods[0], 6),
            _WEIGHT_GRID[likelihoods.argmax()],
        )

    def set_weight(self, feature: int, weight: float) -> None:
        instances, counts, _, bags, _ = self._occurrences[feature]
        self._bag_hazards[bags] += self._change(feature, weight)
        self._evidence[instances] += (weight - self.weights[feature]) * counts
        self.weights[feature] = weight

    def _add_features(self) -> None:
        """Run lazy greedy selection. Gains shrink as bags are explained, so only the top candidate is re-evaluated."""
        queue = [
            (-math.inf, feature)
            for feature in np.flatnonzero(self.weights == 0).tolist()
        ]
        while queue:
            _, feature = heapq.heappop(queue)
            gain, weight = self.best_weight(feature)
            if gain < _FEATURE_PENALTY:
                continue
            if queue and (-gain, feature) > queue[0]:
                heapq.heappush(queue, (-gain, feature))
            else:
                self.set_weight(feature, weight)

    def _refit(self, penalty: float) -> None:
        for feature in np.flatnonzero(self.weights):
            gain, weight = self.best_weight(feature)
            self.set_weight(feature, weight if gain >= penalty else 0)

    def _change(self, feature: int, weight: np.ndarray | float) -> np.ndarray:
        """Return the hazard delta for each bag containing `feature` if its weight were set to `weight`."""
        instances, counts, bag_sizes, _, bag_starts = self._occurrences[feature]
        evidence = self._evidence[instances]
        deltas = hazard(
            evidence + (weight - self.weights[feature]) * counts, bag_sizes
        ) - hazard(evidence, bag_sizes)
        return np.add.reduceat(deltas, bag_starts, axis=-1)

    def _best_leak(self) -> float:
        hazards = _LEAK_HAZARDS[:, None] + np.maximum(self._bag_hazards, 0)
        return float(_LEAK_HAZARDS[_log_likelihood(hazards, self._labels).argmax()])


def _log_likelihood(hazards: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.where(labels, np.log(-np.expm1(-hazards)), -hazards).sum(axis=-1)
