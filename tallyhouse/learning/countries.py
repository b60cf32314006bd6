"""Country-level models: peer group clustering and mortality regression."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations_with_replacement

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import null_if_not_finite, rate
from tallyhouse.panel.days import filter_countries
from tallyhouse.sources.folders import materialize

PEER_FEATURES = (
    "median_age",
    "gdp_per_capita",
    "life_expectancy",
    "human_development_index",
)
MORTALITY_PREDICTORS = ("median_age", "gdp_per_capita", "hospital_beds_per_thousand")

# A predictor is collinear if earlier ones leave less than this share of its variance unexplained.
_MIN_RESIDUAL_VARIANCE = 1e-11


def aggregate_indicators(
    vaccinations: DataFrame, indicators: Sequence[str]
) -> DataFrame:
    """Return each indicator's maximum finite value per location, dropping incomplete locations."""
    max_exprs = [
        F.max(null_if_not_finite(F.col(name))).alias(name) for name in indicators
    ]
    return vaccinations.groupBy("location").agg(*max_exprs).dropna()


def cluster_peer_groups(
    vaccinations: DataFrame, k: int = 4, restarts: int = 8
) -> DataFrame:
    """Cluster countries by age, wealth and development, numbering clusters by ascending age.

    Uses k-means on features standardized to zero mean and unit variance.
    """
    indicators = materialize(
        aggregate_indicators(filter_countries(vaccinations), PEER_FEATURES)
    )
    # Skip constant features, which do not affect distances.
    stat_exprs = [
        F.when(
            F.min(name) < F.max(name), F.array(F.avg(name), F.stddev_pop(name))
        ).alias(name)
        for name in PEER_FEATURES
    ]
    stats = indicators.agg(*stat_exprs).first()
    moments = {name: stats[name] for name in PEER_FEATURES if stats[name]}
    if not moments:
        return indicators.withColumn("peer_group", F.lit(0))

    scaled = [(F.col(name) - mean) / stddev for name, (mean, stddev) in moments.items()]
    features_df = indicators.withColumn("features", array_to_vector(F.array(*scaled)))
    clustered = _fit_best_kmeans(features_df, k, restarts).transform(features_df)

    ages = (
        clustered.groupBy("prediction").agg(F.avg("median_age").alias("age")).collect()
    )
    clusters_by_age = [row.prediction for row in sorted(ages, key=lambda row: row.age)]
    peer_group = F.array_position(F.lit(clusters_by_age), F.col("prediction")) - 1
    return clustered.select(
        *indicators.columns, peer_group.cast("int").alias("peer_group")
    )


def estimate_mortality_factors(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Regress countries' deaths per million on median age, GDP per capita and hospital beds."""
    population = F.max("population")
    mortality = F.when(
        population > 0, rate(F.max("total_deaths"), population, 1_000_000)
    )
    outcomes = (
        filter_countries(deaths)
        .groupBy("location")
        .agg(mortality.alias("mortality"))
        .dropna()
    )
    observations = outcomes.join(
        aggregate_indicators(vaccinations, MORTALITY_PREDICTORS), "location"
    )
    return fit_least_squares(observations, MORTALITY_PREDICTORS, "mortality")


def fit_least_squares(
    df: DataFrame, predictors: Sequence[str], target: str
) -> DataFrame:
    """Fit OLS on a few predictors and return ``term``, ``coefficient`` and ``observations``.

    One aggregation computes the covariances, and Gauss-Jordan elimination runs on that single row.
    If the solution is not unique, all coefficients are null; Spark ML would silently pick one.
    """
    variables = [*predictors, target]
    n_predictors = len(predictors)

    def cell(row: int, column: int) -> Column:
        return F.col(f"cell_{row}_{column}")

    covariances = {}
    for (i, a), (j, b) in combinations_with_replacement(enumerate(variables), 2):
        covariances[f"cell_{i}_{j}"] = covariances[f"cell_{j}_{i}"] = F.covar_pop(a, b)
    can_fit = F.least(
        *[F.min(name) < F.max(name) for name in predictors], F.count("*") > n_predictors
    )
    system = df.agg(
        F.count("*").alias("observations"),
        can_fit.alias("is_unique"),
        F.array(*map(F.avg, variables)).alias("means"),
        F.array(*map(F.var_pop, predictors)).alias("variances"),
        *[covariance.alias(name) for name, covariance in covariances.items()],
    )

    for step in range(n_predictors):
        pivot = cell(step, step)
        is_independent = pivot > _MIN_RESIDUAL_VARIANCE * F.col("variances")[step]
        updates = {"is_unique": F.col("is_unique") & is_independent}
        for column in range(step + 1, n_predictors + 1):
            scaled = F.try_divide(cell(step, column), pivot)
            for row in range(n_predictors):
                reduced = (
                    scaled
                    if row == step
                    else cell(row, column) - cell(row, step) * scaled
                )
                updates[f"cell_{row}_{column}"] = reduced
        system = system.withColumns(updates)

    means = F.col("means")
    slopes = [cell(row, n_predictors) for row in range(n_predictors)]
    intercept = means[n_predictors] - sum(
        slope * means[row] for row, slope in enumerate(slopes)
    )
    terms = [
        F.struct(
            F.lit(term).alias("term"),
            F.when(F.col("is_unique"), value).alias("coefficient"),
        )
        for term, value in zip(["intercept", *predictors], [intercept, *slopes])
    ]
    return system.select(F.inline(F.array(*terms)), "observations")


def _fit_best_kmeans(features_df: DataFrame, k: int, restarts: int) -> KMeansModel:
    """Return the lowest-cost of several parallel fits, as one can hit a poor local optimum."""
    estimators = [
        KMeans(k=k, initSteps=k, maxIter=100, tol=1e-3, seed=seed)
        for seed in range(restarts)
    ]
    inherit_job_group = inheritable_thread_target(features_df.sparkSession)
    with ThreadPoolExecutor(restarts) as pool:
        futures = [
            pool.submit(inherit_job_group(kmeans.fit), features_df)
            for kmeans in estimators
        ]
    return min(
        (future.result() for future in futures),
        key=lambda model: model.summary.trainingCost,
    )
