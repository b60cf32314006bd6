"""Sampling without replacement from populations of any size, as Spark expressions.

Samples are deterministic given the ``seed`` column, so task retries produce the same result.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# By Hoeffding's bound, deviating from the mean by this many sqrt(n) has probability below 1e-30.
_REACH = 6


def sample_counts(category_sizes: Column, draws: Column, seed: Column) -> Column:
    """Sample ``draws`` items from an array of category sizes and return the count per category."""

    def sample_category(state: Column, successes: Column) -> Column:
        sampled = state["taken"]
        remaining_draws = state["due"]
        failures = state["balls"] - successes
        return _sample_hypergeometric(
            successes,
            failures,
            remaining_draws,
            F.xxhash64(seed, F.size(sampled)),
            lambda k: _build_sampler_state(
                F.array_append(sampled, k), remaining_draws - k, failures
            ),
        )

    population = F.aggregate(
        category_sizes, F.lit(0).cast("long"), lambda acc, size: acc + size
    )
    initial = _build_sampler_state(
        F.array().cast("array<long>"), draws.cast("long"), population
    )
    return F.aggregate(category_sizes, initial, sample_category)["taken"]


def _build_sampler_state(
    sampled: Column, remaining_draws: Column, population: Column
) -> Column:
    return F.struct(
        sampled.alias("taken"), remaining_draws.alias("due"), population.alias("balls")
    )


def _sample_hypergeometric(
    successes: Column,
    failures: Column,
    draws: Column,
    seed: Column,
    finish: Callable[[Column], Column],
) -> Column:
    """Sample a hypergeometric success count and apply ``finish`` to it.

    Uses the Gumbel-max trick: pick the count with the largest log-probability plus Gumbel noise.
    The probabilities need not be normalised, so each is derived from the previous one by a ratio.
    """
    mean = draws * (successes / F.greatest(successes + failures, F.lit(1)))
    max_deviation = _REACH * F.sqrt(F.least(draws, successes))
    lower_bound = F.greatest(F.floor(mean - max_deviation), draws - failures, F.lit(0))
    upper_bound = F.least(F.ceil(mean + max_deviation), draws, successes)

    def build_state(log_weight: Column, best: Column) -> Column:
        return F.struct(log_weight.alias("log_weight"), best.alias("best"))

    def build_candidate(score: Column, count: Column) -> Column:
        return F.struct(score.alias("score"), count.alias("count"))

    def update_state(state: Column, k: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, k), 12) + 0.5) / 2.0**52
        score = state["log_weight"] - F.log(-F.log(uniform))
        ratio = (successes - k) / (k + 1) * (draws - k) / (failures - draws + k + 1)
        best = F.greatest(state["best"], build_candidate(score, k))
        return build_state(state["log_weight"] + F.log(ratio), best)

    initial = build_state(
        F.lit(0.0), build_candidate(F.lit(float("-inf")), lower_bound)
    )
    counts = F.sequence(lower_bound, upper_bound)
    return F.aggregate(
        counts, initial, update_state, lambda state: finish(state["best"]["count"])
    )
