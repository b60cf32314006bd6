"""Unsupervised probabilistic model for matching sale records.

Follows Fellegi and Sunter (1969), but with two latent variables per pair instead of one: same
property and same transaction. A resale shares only the property, the parcels of a joint deed share
only the transaction, and a duplicate shares both. A single latent variable would misclassify
resales and joint deeds as matches.
"""

from dataclasses import dataclass
from math import prod
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Per-field agreement levels. A missing value is not evidence for or against a match.
MISSING, DIFFERENT, CLOSE, EQUAL = range(4)

PROPERTY_FIELDS = ("parcel", "street", "city", "assessment")
TRANSACTION_FIELDS = ("deed", "date", "price", "owner")
FIELDS = (*PROPERTY_FIELDS, *TRANSACTION_FIELDS)

# Prior probabilities of DIFFERENT, CLOSE and EQUAL when the latent variable is false (row 0) or
# true (row 1). They initialize EM and act as pseudocounts to stabilize estimates on small inputs.
_PRIOR_PROBABILITIES = np.array([[0.95, 0.03, 0.02], [0.02, 0.08, 0.90]])
_PRIOR_PAIR_COUNT = 20
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class MatchModel:
    """Latent class model over the agreement levels of record pairs.

    ``shares[p, t]`` is the proportion of pairs with same-property ``p`` and same-transaction ``t``.
    ``chances[field][state, level]`` is the probability of a level given the field's latent state.
    """

    shares: np.ndarray
    chances: dict[str, np.ndarray]

    @classmethod
    def fit(cls, comparisons: DataFrame) -> Self:
        """Fit by expectation maximization (EM) on one agreement level column per field.

        Spark counts the pairs per agreement pattern, so at most 4^8 rows are collected.
        """
        pattern_counts = comparisons.groupBy(*FIELDS).count().collect()
        table = np.array(pattern_counts, dtype=np.int64).reshape(-1, len(FIELDS) + 1)
        levels = dict(zip(FIELDS, table.T))
        counts = table[:, -1]
        model = cls._from_expected(levels, np.zeros((len(counts), 2, 2)))
        for _ in range(_MAX_ITERATIONS):
            expected_counts = model._posterior(levels) * counts[:, None, None]
            model, previous = cls._from_expected(levels, expected_counts), model
            if np.allclose(model.shares, previous.shares, rtol=1e-7, atol=0):
                break
        return model

    def score(self, comparisons: DataFrame) -> DataFrame:
        """Add ``match_probability`` (same sale) and ``property_probability`` (same property)."""

        def likelihood(fields: tuple[str, ...], state: int) -> Column:
            return prod(
                F.get(F.lit(self.chances[name][state].tolist()), name)
                for name in fields
            )

        weights = {
            (p, t): likelihood(PROPERTY_FIELDS, p)
            * likelihood(TRANSACTION_FIELDS, t)
            * float(prior)
            for (p, t), prior in np.ndenumerate(self.shares)
        }
        total = sum(weights.values())
        return comparisons.withColumns(
            {
                "match_probability": weights[1, 1] / total,
                "property_probability": (weights[1, 0] + weights[1, 1]) / total,
            }
        )

    def _posterior(self, levels: dict[str, np.ndarray]) -> np.ndarray:
        property_likelihood, transaction_likelihood = (
            prod(self.chances[name][:, levels[name]] for name in fields)
            for fields in (PROPERTY_FIELDS, TRANSACTION_FIELDS)
        )
        weights = np.einsum(
            "pt,pn,tn->npt", self.shares, property_likelihood, transaction_likelihood
        )
        return weights / weights.sum(axis=(1, 2), keepdims=True)

    @classmethod
    def _from_expected(
        cls, levels: dict[str, np.ndarray], expected_counts: np.ndarray
    ) -> Self:
        """Estimate parameters from expected pair counts per pattern and latent class (M-step)."""
        level_probs = {}
        for name in FIELDS:
            state_counts = expected_counts.sum(axis=2 if name in PROPERTY_FIELDS else 1)
            level_counts = state_counts.T @ np.eye(4)[levels[name]]
            smoothed = (
                level_counts[:, DIFFERENT:] + _PRIOR_PAIR_COUNT * _PRIOR_PROBABILITIES
            )
            smoothed /= smoothed.sum(axis=1, keepdims=True)
            level_probs[name] = np.hstack([np.ones((2, 1)), smoothed])
        class_counts = expected_counts.sum(axis=0) + _PRIOR_PAIR_COUNT / 4
        return cls(class_counts / class_counts.sum(), level_probs)
