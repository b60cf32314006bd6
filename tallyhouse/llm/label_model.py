"""Estimate the accuracy of rules that vote on a latent label, without labelled examples.

This is the two-class model of Dawid and Skene (1979). Given the label, rules vote independently,
each with one accuracy on good rows and another on bad rows. Abstentions carry no information.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1

# Fitting collects one count per vote pattern to the driver, and there are up to 3 ** rules of them.
MAX_RULES = 13

# Pseudo-counts encode the prior that a rule rarely rejects a good row and catches some bad ones.
# They prevent label switching and class collapse on small inputs.
_IMAGINED_VOTES = 10
_BELIEF_ON_GOOD = 0.98
_BELIEF_ON_BAD = 0.3

_MAX_STEPS, _TOLERANCE = 1_000, 1e-9


@dataclass(frozen=True)
class LabelModel:
    """The ``prior`` probability of a good row, and each rule's accuracy on good and bad rows."""

    prior: float
    accuracies: dict[str, tuple[float, float]]

    def probability(self, votes: Mapping[str, Column]) -> Column:
        """Return the posterior probability that a row with these votes is good."""
        log_odds = F.lit(float(np.log(self.prior / (1 - self.prior))))
        for rule, accuracies in self.accuracies.items():
            pos_llr, neg_llr = map(float, _compute_log_likelihood_ratios(*accuracies))
            log_odds += F.get(F.lit([neg_llr, 0.0, pos_llr]), votes[rule] - BAD)
        return 1 / (1 + F.exp(-log_odds))


def fit_label_model(df: DataFrame, votes: Mapping[str, Column]) -> LabelModel:
    """Fit the model on all rows by expectation-maximisation, counting vote patterns in one pass."""
    if not 0 < len(votes) <= MAX_RULES:
        raise ValueError(f"A label model takes from 1 to {MAX_RULES} rules.")
    pattern_code = sum((vote - BAD) * 3**i for i, vote in enumerate(votes.values()))
    counts = (
        df.select(pattern_code.alias("code"))
        .groupBy("code")
        .count()
        .toArrow()
        .sort_by("code")
    )
    patterns = (
        counts["code"].to_numpy()[:, None] // 3 ** np.arange(len(votes)) % 3 + BAD
    )
    prior, sensitivity, specificity = _estimate_parameters(
        patterns, counts["count"].to_numpy()
    )
    return LabelModel(
        prior, dict(zip(votes, zip(sensitivity.tolist(), specificity.tolist())))
    )


def _estimate_parameters(
    patterns: np.ndarray, counts: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    pos_votes = (patterns == GOOD).astype(float)
    neg_votes = (patterns == BAD).astype(float)

    def estimate_accuracy(
        weights: np.ndarray, correct: np.ndarray, prior_mean: float
    ) -> np.ndarray:
        num_votes = weights @ pos_votes + weights @ neg_votes
        return (weights @ correct + prior_mean * _IMAGINED_VOTES) / (
            num_votes + _IMAGINED_VOTES
        )

    posterior = 0.5 ** neg_votes.sum(axis=1)
    for _ in range(_MAX_STEPS):
        good_counts = counts * posterior
        prior = (good_counts.sum() + 1) / (counts.sum() + 2)
        sensitivity = estimate_accuracy(good_counts, pos_votes, _BELIEF_ON_GOOD)
        # A rule may be uninformative, but its negative vote must never raise a row's posterior.
        specificity = np.maximum(
            estimate_accuracy(counts - good_counts, neg_votes, _BELIEF_ON_BAD),
            1 - sensitivity,
        )

        pos_llr, neg_llr = _compute_log_likelihood_ratios(sensitivity, specificity)
        log_odds = (
            np.log(prior / (1 - prior)) + pos_votes @ pos_llr + neg_votes @ neg_llr
        )
        prev_posterior = posterior
        posterior = 1 / (1 + np.exp(-log_odds))
        if np.abs(posterior - prev_posterior).max(initial=0) < _TOLERANCE:
            break
    return float(prior), sensitivity, specificity


def _compute_log_likelihood_ratios(
    sensitivity: np.ndarray | float, specificity: np.ndarray | float
) -> tuple:
    """Return the log-likelihood ratios (good vs. bad) of a positive and a negative vote."""
    return np.log(sensitivity / (1 - specificity)), np.log(
        (1 - sensitivity) / specificity
    )
