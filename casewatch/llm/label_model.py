"""Estimate the accuracy of several noisy labellers from their agreement, without ground truth.

Votes are assumed conditionally independent given the true class, and expectation-maximisation fits
an accuracy per labeller and class (Dawid and Skene, 1979). A vote is 1 for good, -1 for bad, or 0
to abstain. Abstentions are treated as uninformative.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from casewatch.llm.learning import sigmoid

_FIT_ITERATIONS = 100
# Pseudo-counts that smooth the estimates when a class has few documents.
_PRIOR_VOTES = 10
_PRIOR_ON_GOOD = 0.99
_PRIOR_ON_BAD = 0.4
_PRIOR_GOOD_SHARE = 0.8
# Accuracy floors prevent label switching: a labeller must flag bad texts more often than good ones.
_LEAST_ON_GOOD, _LEAST_ON_BAD = 0.9, 0.1


@dataclass(frozen=True)
class LabelModel:
    """The class prior of good documents and each labeller's per-class accuracy."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes."""
        good_log_ratio = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_log_ratio = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good))
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds + (votes > 0) @ good_log_ratio - (votes < 0) @ bad_log_ratio
        )


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the model to distinct vote patterns, weighted by their document counts."""
    ones = np.ones(votes.shape[1])
    model = LabelModel(_PRIOR_GOOD_SHARE, _PRIOR_ON_GOOD * ones, _PRIOR_ON_BAD * ones)
    for _ in range(_FIT_ITERATIONS):
        n_good = counts * model.posterior(votes)
        n_bad = counts - n_good
        accuracy_on_good = _smoothed_rate(
            n_good @ (votes > 0), n_good @ (votes != 0), _PRIOR_ON_GOOD
        )
        accuracy_on_bad = _smoothed_rate(
            n_bad @ (votes < 0), n_bad @ (votes != 0), _PRIOR_ON_BAD
        )
        model = LabelModel(
            _smoothed_rate(n_good.sum(), counts.sum(), _PRIOR_GOOD_SHARE),
            np.maximum(accuracy_on_good, _LEAST_ON_GOOD),
            np.maximum(accuracy_on_bad, _LEAST_ON_BAD),
        )
    return model


def _smoothed_rate(
    successes: np.ndarray, trials: np.ndarray, prior: float
) -> np.ndarray:
    return (successes + _PRIOR_VOTES * prior) / (trials + _PRIOR_VOTES)
