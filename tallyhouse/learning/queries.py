"""Entry points that fit each model with default arguments on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.learning import countries, forecast, linkage, price_index, sales
from tallyhouse.learning.model_store import ModelStore
from tallyhouse.sources.datasets import read_table


def sale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict prices for sales from 2019 onward and save the model as ``sale_price``."""
    staging = read_table(spark, data_dir, "housing_staging")
    model = ModelStore(spark).save("sale_price", sales.fit_price_model(staging))
    return sales.predict_prices(model, staging)


def vacancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each record's sold-as-vacant probability and save the model as ``vacancy``."""
    staging = read_table(spark, data_dir, "housing_staging")
    model = ModelStore(spark).save("vacancy", sales.fit_vacancy_model(staging))
    return sales.predict_vacancy(model, staging)


def death_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest week-ahead forecasts on the last three weeks; save the model as ``daily_deaths``."""
    model, forecasts = forecast.backtest(read_table(spark, data_dir, "daily_deaths"))
    ModelStore(spark).save("daily_deaths", model)
    return forecasts


def death_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all reports and forecast the seven days after each country's last report."""
    deaths = read_table(spark, data_dir, "daily_deaths")
    return forecast.forecast_deaths(forecast.fit_model(deaths), deaths)


def peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster countries into four groups by age, wealth and development."""
    return countries.cluster_peer_groups(
        read_table(spark, data_dir, "daily_vaccinations")
    )


def mortality_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress deaths per million on median age, GDP per capita and hospital beds."""
    panels = [
        read_table(spark, data_dir, name)
        for name in ("daily_deaths", "daily_vaccinations")
    ]
    return countries.estimate_mortality_factors(*panels)


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quarterly repeat-sales house price index."""
    return price_index.compute_repeat_sales_index(
        read_table(spark, data_dir, "housing_staging")
    )


def linked_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct sale record with its best match probability, sale ID and parcel ID."""
    return linkage.link_records(read_table(spark, data_dir, "housing_staging"))
