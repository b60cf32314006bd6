"""Week-ahead forecasts of daily deaths per country.

A single regression, pooled across countries, predicts the log-scale deviation from the last
observed week's mean. Its main signal is case growth, a leading indicator of deaths. With little
training data, it falls back on that mean. All features are lagged by at least a full week.
"""

import math

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import clamp
from tallyhouse.learning.fitting import fit, with_features
from tallyhouse.panel.days import (
    DAY_KEY,
    filter_countries,
    daily_reports,
    location_day_window,
)
from tallyhouse.sources.folders import materialize

HORIZON_DAYS = 7
TEST_DAYS = 21

_COMPARISON_COLUMNS = ["actual_deaths", "baseline_deaths"]


def fit_model(deaths: DataFrame) -> PipelineModel:
    """Fit a model on all reports, for use with :func:`forecast_deaths`."""
    return _fit(_build_features(_prepare_daily_reports(deaths)))


def backtest(
    deaths: DataFrame, test_days: int = TEST_DAYS
) -> tuple[PipelineModel, DataFrame]:
    """Fit a model on earlier reports and forecast the last ``test_days`` days.

    Training ends a week before the test period begins to prevent data leakage. Each forecast is
    returned with the actual value and, as a baseline, the value from a week earlier.
    """
    reports = materialize(_build_features(_prepare_daily_reports(deaths)))
    day = F.unix_date("day")
    test_start = (reports.agg(F.max(day)).first()[0] or 0) - test_days + 1
    model = _fit(reports.filter(day <= test_start - HORIZON_DAYS))
    forecast = model.transform(
        reports.filter(day >= test_start).dropna(subset=_COMPARISON_COLUMNS)
    )
    return model, forecast.select(*DAY_KEY, *_COMPARISON_COLUMNS, _predicted_deaths())


def forecast_deaths(model: PipelineModel, deaths: DataFrame) -> DataFrame:
    """Forecast daily deaths for the seven days after each country's last report."""
    reports = _prepare_daily_reports(deaths)
    future_days = (
        reports.groupBy("location")
        .agg(F.max("day").alias("last_day"))
        .withColumn("days_ahead", F.explode(F.sequence(F.lit(1), F.lit(HORIZON_DAYS))))
        .select(
            "location", F.date_add("last_day", "days_ahead").alias("day"), "days_ahead"
        )
    )
    features_df = _build_features(
        reports.unionByName(future_days, allowMissingColumns=True)
    )
    forecast = model.transform(features_df.dropna(subset="days_ahead"))
    return forecast.select(*DAY_KEY, "days_ahead", _predicted_deaths())


def _fit(reports: DataFrame) -> PipelineModel:
    log_deviation = F.log1p("actual_deaths") - F.col("feature_level")
    train_df = reports.dropna(subset=_COMPARISON_COLUMNS).withColumn(
        "label", log_deviation
    )
    return fit(LinearRegression(solver="normal", regParam=0.02), train_df, [0.0])


def _prepare_daily_reports(deaths: DataFrame) -> DataFrame:
    def clip_at_zero(name: str) -> Column:
        return F.when(F.col(name) < 0, 0).otherwise(F.col(name))

    return daily_reports(filter_countries(deaths), "new_cases", "new_deaths").select(
        *DAY_KEY,
        clip_at_zero("new_cases").alias("cases"),
        clip_at_zero("new_deaths").alias("actual_deaths"),
    )


def _build_features(reports: DataFrame) -> DataFrame:
    def lagged(aggregate: Column, lag_days: int, window_days: int) -> Column:
        """Aggregate over ``window_days`` days ending ``lag_days`` before the forecast origin."""
        end = -HORIZON_DAYS - lag_days
        return aggregate.over(
            location_day_window().rangeBetween(end - window_days + 1, end)
        )

    mean_deaths = F.avg("actual_deaths")
    mean_cases = F.avg("cases")
    lagged_df = reports.withColumns(
        {
            "baseline_deaths": lagged(F.max("actual_deaths"), 0, 1),
            "same_day_before": F.log1p(lagged(mean_deaths, 7, 1)),
            "recent_deaths": F.log1p(lagged(mean_deaths, 0, 3)),
            "recent_cases": F.log1p(lagged(mean_cases, 0, 3)),
            **{
                f"deaths_{week}": F.log1p(lagged(mean_deaths, 7 * week, 7))
                for week in range(2)
            },
            **{
                f"cases_{week}": F.log1p(lagged(mean_cases, 7 * week, 7))
                for week in range(3)
            },
        }
    )
    level = F.col("deaths_0")
    numeric_features = {
        "level": level,
        "weekday": F.log1p("baseline_deaths") - level,
        "weekday_before": F.col("same_day_before") - F.col("deaths_1"),
        "death_turn": F.col("recent_deaths") - level,
        "death_growth": level - F.col("deaths_1"),
        "case_turn": F.col("recent_cases") - F.col("cases_0"),
        "case_growth": F.col("cases_0") - F.col("cases_1"),
        "case_growth_before": F.col("cases_1") - F.col("cases_2"),
    }
    return with_features(lagged_df, numeric_features)


def _predicted_deaths() -> Column:
    log_deaths = clamp(F.col("feature_level") + F.col("prediction"), 0, math.log(2**63))
    return F.expm1(log_deaths).alias("predicted_deaths")
