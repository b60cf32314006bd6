"""Entry points that run table and validation jobs on a data directory with default arguments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.sources.datasets import read_table
from tallyhouse.sources.tables import Namespace

_DAILY_MEASURES_SCHEMA = schemas.build_schema(
    location=schemas.TEXT, day=schemas.DATE, measure=schemas.TEXT, amount=schemas.DOUBLE
)


def daily_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a long-format table of daily cases and doses, appending each panel by column position."""
    namespace = Namespace.fresh(spark)
    namespace.create("daily_measures", _DAILY_MEASURES_SCHEMA)
    measure_by_table = {
        "daily_deaths": "new_cases",
        "daily_vaccinations": "new_vaccinations",
    }
    for table, measure in measure_by_table.items():
        df = read_table(spark, data_dir, table)
        namespace.append(
            "daily_measures", df.select("location", "date", F.lit(measure), measure)
        )
    return namespace.read("daily_measures")
