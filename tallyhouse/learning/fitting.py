"""Helpers for fitting Spark ML models on plain feature columns."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.folders import Scratch

# Number of hash buckets for categorical features. Hashing avoids collecting a vocabulary.
_HASHED_FEATURES = 256
_PRIOR_WEIGHT = 1e-6
_REFITS = 2


def with_features(
    df: DataFrame,
    numeric: dict[str, Column],
    categorical: dict[str, Column] | None = None,
) -> DataFrame:
    """Add feature columns for :func:`fit`. Nulls become 0 if numeric, else their own category."""
    tags = [
        F.concat_ws("=", F.lit(name), value)
        for name, value in (categorical or {}).items()
    ]
    columns = {
        f"feature_{name}": F.coalesce(value.cast("double"), F.lit(0.0))
        for name, value in numeric.items()
    }
    return df.withColumns(columns | ({"tags": F.array(*tags)} if tags else {}))


def fit(
    estimator: Estimator,
    train_df: DataFrame,
    prior_labels: Sequence[float],
    weight: Column | float = 1.0,
) -> PipelineModel:
    """Fit a pipeline on a DataFrame with feature columns and a ``label``.

    Adds one synthetic row with empty features and near-zero weight per prior label. Fitting thus
    succeeds even on empty or single-class data, where the model falls back on the prior.
    """
    numeric_cols = _get_numeric_feature_columns(train_df)
    empty_features = {name: F.lit(0.0) for name in numeric_cols}
    stages = [VectorAssembler(inputCols=numeric_cols, outputCol="features")]
    if "tags" in train_df.columns:
        empty_features["tags"] = F.array().cast("array<string>")
        stages = [
            HashingTF(
                inputCol="tags", outputCol="hashed", numFeatures=_HASHED_FEATURES
            ),
            VectorAssembler(inputCols=[*numeric_cols, "hashed"], outputCol="features"),
        ]

    labels = train_df.sparkSession.tvf.explode(F.lit(list(prior_labels))).toDF("label")
    prior = labels.withColumns(empty_features | {"weight": F.lit(_PRIOR_WEIGHT)})
    weighted = (
        train_df.withColumn("weight", F.lit(weight)).select(prior.columns).union(prior)
    )
    return Pipeline(stages=[*stages, estimator.setWeightCol("weight")]).fit(weighted)


def fit_on_counts(
    estimator: Estimator, train_df: DataFrame, prior_labels: Sequence[float]
) -> PipelineModel:
    """Fit like :func:`fit` on low-cardinality features, in one pass over the training data.

    Identical rows are aggregated and weighted by count, and the optimizer iterates over the result.
    """
    counts = train_df.groupBy(
        "label", "tags", *_get_numeric_feature_columns(train_df)
    ).count()
    with Scratch(train_df.sparkSession) as scratch:
        return fit(
            estimator, scratch.keep(counts), prior_labels, F.col("count").cast("double")
        )


def fit_robustly(
    regressor: Estimator, train_df: DataFrame, prior_label: float, noise_scale: float
) -> PipelineModel:
    """Fit a regression that is robust to label outliers.

    Iteratively refits with Cauchy weights, which downweight rows whose previous residual is much
    larger than ``noise_scale``. Features are computed once and reused across fits.
    """
    residual = (F.col("label") - F.col("prediction")) / noise_scale
    weight = 1 / (1 + residual * residual)
    with Scratch(train_df.sparkSession) as scratch:
        train_df = scratch.keep(
            train_df.select("label", "tags", *_get_numeric_feature_columns(train_df))
        )
        model = fit(regressor, train_df, [prior_label])
        for _ in range(_REFITS):
            model = fit(regressor, model.transform(train_df), [prior_label], weight)
    return model


def _get_numeric_feature_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name.startswith("feature_")]
