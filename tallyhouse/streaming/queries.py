"""Queries that run each streaming job over all available files in a data folder."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.panel.days import REPORT_KEY
from tallyhouse.panel.revisions import MONTH
from tallyhouse.schemas import CLEANED_COLUMNS
from tallyhouse.sources.datasets import stream_table
from tallyhouse.sources.tables import BATCH_ID, Namespace
from tallyhouse.streaming import panels, sales
from tallyhouse.streaming.sink import Sink


def weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly cases and deaths per continent."""
    return _run_available_now(
        spark, data_dir, panels.keep_weekly_totals, "daily_deaths"
    )


def full_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak full vaccination per country, reading each panel as a separate stream."""
    sources = ["daily_deaths", "daily_vaccinations"]
    return _run_available_now(spark, data_dir, panels.keep_full_coverage, *sources)


def rolling_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily doses and their running total per location."""
    result = _run_available_now(
        spark, data_dir, panels.keep_rolling_doses, "daily_vaccinations"
    )
    return result.select(*REPORT_KEY, "doses", "rolling_doses")


def latest_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each revised report, excluding deleted reports."""
    result = _run_available_now(
        spark, data_dir, panels.keep_latest_revisions, "daily_revisions"
    )
    leading_columns = [*REPORT_KEY, "revision_id", "issued_at"]
    return result.select(
        *leading_columns, *result.drop(*leading_columns, MONTH).columns
    )


def cleaned_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned sale records, with missing addresses backfilled from the whole stream."""
    result = _run_available_now(
        spark, data_dir, sales.keep_cleaned_sales, "housing_staging"
    )
    return result.select(*CLEANED_COLUMNS)


def unique_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated sales."""
    return _run_available_now(
        spark, data_dir, sales.keep_unique_sales, "housing_staging"
    ).drop(BATCH_ID)


def _run_available_now(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., StreamingQuery],
    *sources: str
) -> DataFrame:
    sink = Sink(Namespace.fresh(spark), "maintained")
    job(
        *[stream_table(spark, data_dir, name) for name in sources], sink
    ).awaitTermination()
    return sink.rows()
