"""Weak supervision label model that estimates labeler accuracies from their agreement alone.

Each labeler votes 1 (positive), -1 (negative) or 0 (abstain) and has its own accuracy (Dawid and
Skene, 1979). Spark counts the occurrences of each vote pattern across the dataset. These counts, at
most ``3 ** n_labelers`` of them, are sufficient statistics for the estimate.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, exp, lit, when, zip_with

# Prior accuracy of each labeler, and the strength of that prior as a pseudo-count of votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 10
# Clamp accuracies so that no labeler has its votes inverted or outweighs all the others combined.
_ACCURACY_RANGE = (0.55, 0.99)


def vote(yes: Column | bool = False, no: Column | bool = False) -> Column:
    """Return -1 if ``no`` is true, else 1 if ``yes`` is true, else 0. Null conditions are treated as false."""
    return when(lit(no), -1).when(lit(yes), 1).otherwise(0)


def sigmoid(log_odds: float) -> float:
    return 0.5 + 0.5 * math.tanh(log_odds / 2)


def logistic(values: Column, weights: Sequence[float]) -> Column:
    """Apply the logistic function to the weighted sum of an array column."""
    terms = zip_with(values, lit(list(weights)), lambda value, weight: value * weight)
    return 1 / (1 + exp(-aggregate(terms, lit(0.0), lambda acc, term: acc + term)))


@dataclass(frozen=True)
class LabelModel:
    """Per-labeler accuracies, in vote order. Assumes a uniform class prior."""

    accuracies: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        pattern_counts: Iterable[tuple[Sequence[int], int]],
        n_labelers: int,
        max_iter: int = 200,
    ) -> LabelModel:
        """Estimate accuracies by expectation-maximisation over (vote pattern, count) pairs."""
        pattern_counts = sorted(pattern_counts)
        model = cls((_PRIOR_ACCURACY,) * n_labelers)
        low, high = _ACCURACY_RANGE
        for _ in range(max_iter):
            correct_votes, total_votes = [
                _PRIOR_ACCURACY * _PRIOR_VOTES
            ] * n_labelers, [_PRIOR_VOTES] * n_labelers
            for votes, count in pattern_counts:
                p_positive = model.posterior(votes)
                for i, label in enumerate(votes):
                    if label:
                        total_votes[i] += count
                        correct_votes[i] += count * (
                            p_positive if label > 0 else 1 - p_positive
                        )
            previous_model = model
            model = cls(
                tuple(
                    min(max(correct / n, low), high)
                    for correct, n in zip(correct_votes, total_votes)
                )
            )
            if math.dist(previous_model.accuracies, model.accuracies) < 1e-7:
                break
        return model

    @property
    def weights(self) -> list[float]:
        """The log-odds contribution of a positive vote from each labeler."""
        return [math.log(accuracy / (1 - accuracy)) for accuracy in self.accuracies]

    def posterior(self, votes: Sequence[int]) -> float:
        return sigmoid(
            sum(
                label * weight
                for label, weight in zip(votes, self.weights, strict=True)
            )
        )

    def probability(self, votes: Column) -> Column:
        """Compute ``posterior`` for a column of vote arrays."""
        return logistic(votes, self.weights)
