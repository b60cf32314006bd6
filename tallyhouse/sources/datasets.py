"""Readers for a data directory that stores each input table as ``<name>.parquet``."""

import re

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas

TABLE_SCHEMAS = {
    "daily_deaths": schemas.DAILY_DEATHS,
    "daily_vaccinations": schemas.DAILY_VACCINATIONS,
    "daily_revisions": schemas.DAILY_REVISIONS,
    "housing_staging": schemas.HOUSING_STAGING,
    "housing_changes": schemas.HOUSING_CHANGES,
    "deaths_csv": schemas.LINES,
    "vaccinations_csv": schemas.LINES,
    "housing_csv": schemas.LINES,
}

# Maximum input size per micro-batch, so a backlog is processed in restartable increments.
BYTES_PER_BATCH = 256 * 2**30


def escape_glob_path(path: str) -> str:
    """Escape glob characters so that Spark treats the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", BYTES_PER_BATCH
    )
    # File streams require a directory or glob; the braces make this a glob so a single file works.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
