"""Local SparkSession factory. On a cluster, use the session that ``spark-submit`` sets up."""

from pyspark.sql import SparkSession


def local_session(
    cores: int = 8, config_overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local session with one shuffle partition per core and no Spark UI."""
    defaults = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Recording the Python call site of every expression slows down building wide plans.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("tallyhouse")
    return builder.config(map=defaults | (config_overrides or {})).getOrCreate()
