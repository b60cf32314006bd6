"""Quarterly repeat-sales house price index.

Comparing sales of the same parcel controls for property characteristics (Bailey, Muth and Nourse,
1963). The regression needs only a count and a sum per pair of quarters. Spark computes these
aggregates, so the size of the linear system depends on the number of quarters, not the row count.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.housing.market import find_repeat_sales
from tallyhouse.learning.sales import MIN_MARKET_PRICE
from tallyhouse.sources.folders import materialize


def compute_repeat_sales_index(staging: DataFrame) -> DataFrame:
    """Return each quarter's repeat-sale pair count and price index (earliest quarter = 100).

    The index is null for quarters not connected to the earliest by a chain of repeat sales.
    """
    quarter_pairs = materialize(
        find_repeat_sales(staging, MIN_MARKET_PRICE)
        .groupBy(
            _quarter("previous_date").alias("earlier"),
            _quarter("saledate").alias("later"),
        )
        .agg(
            F.count("*").alias("pairs"),
            F.sum(F.log(F.col("price") / F.col("previous_price"))).alias("log_change"),
        )
        .filter(F.col("earlier") != F.col("later"))
    )
    table = quarter_pairs.toArrow()
    effects = _solve_quarter_effects(
        *(table[name].to_numpy() for name in quarter_pairs.columns)
    )
    effect_map = F.map_from_arrays(F.lit(list(effects)), F.lit(list(effects.values())))
    effect = F.try_element_at(effect_map.cast("map<int,double>"), F.col("quarter"))
    return (
        quarter_pairs.select(
            F.explode(F.array("earlier", "later")).alias("quarter"), "pairs"
        )
        .groupBy("quarter")
        .agg(F.sum("pairs").alias("pairs"))
        .select(
            F.date_from_unix_date("quarter").alias("quarter_start"),
            "pairs",
            (100 * F.exp(effect)).alias("price_index"),
        )
    )


def _quarter(date_col: str) -> Column:
    return F.unix_date(F.trunc(date_col, "quarter"))


def _solve_quarter_effects(
    earlier: np.ndarray,
    later: np.ndarray,
    pair_counts: np.ndarray,
    log_change: np.ndarray,
) -> dict[int, float]:
    """Solve the normal equations for quarters connected to the first, whose effect is set to 0."""
    quarters, endpoints = np.unique(
        np.concatenate([earlier, later]), return_inverse=True
    )
    start, end = np.split(endpoints, 2)
    size = len(quarters)
    reachable = np.arange(size) == 0
    while (frontier := reachable[start] != reachable[end]).any():
        reachable[start[frontier]] = reachable[end[frontier]] = True
    is_free = reachable & (np.arange(size) > 0)

    def net_by_quarter(change: np.ndarray) -> np.ndarray:
        return (
            np.bincount(end, change, size) - np.bincount(start, change, size)
        ) * is_free

    effects = _conjugate_gradients(
        lambda x: net_by_quarter(pair_counts * (x[end] - x[start])),
        net_by_quarter(log_change),
        diagonal=np.bincount(endpoints, np.tile(pair_counts, 2), size),
    )
    return dict(zip(quarters[reachable].tolist(), effects[reachable].tolist()))


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system matrix-free; mistyped years could make the matrix huge."""
    solution, residual = np.zeros(len(rhs)), rhs
    direction = residual / diagonal
    error = initial_error = residual @ direction
    # In exact arithmetic, one iteration per unknown would be enough.
    for _ in range(100 * (len(rhs) + 1)):
        if error <= 1e-28 * initial_error:
            return solution
        product = matvec(direction)
        step = error / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous_error * direction
    raise ArithmeticError("The price index did not converge.")
