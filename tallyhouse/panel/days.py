"""Shared panel helpers for filtering countries and deduplicating reports by location and day.

The data mixes subtotals such as World with countries and may have multiple reports per day. Time
series jobs first deduplicate to one row per location and day, which bounds each series by its date
range. At least for hot locations, this uses partial aggregation before the shuffle.
"""

from pyspark.sql import DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.dates import truncate_to_day
from tallyhouse.operators.skew import HotKeys, shuffle_partitions
from tallyhouse.sources.folders import materialize

REPORT_KEY = ["location", "date"]
DAY_KEY = ["location", "day"]

# Locations that are aggregates of other locations.
WORLD = "World"
CONTINENTS = ("Africa", "Asia", "Europe", "North America", "Oceania", "South America")
SUBTOTALS = (*CONTINENTS, "European Union", "International", WORLD)


def filter_non_null_continent(panel: DataFrame) -> DataFrame:
    """Return rows with a non-null continent. Empty strings are kept."""
    return panel.filter(F.col("continent").isNotNull())


def filter_countries(panel: DataFrame) -> DataFrame:
    """Return rows with a non-null location and a non-null, non-empty continent."""
    return panel.filter((F.col("continent") != "") & F.col("location").isNotNull())


def drop_null_keys(panel: DataFrame) -> DataFrame:
    """Drop rows with a null location or date."""
    return panel.filter(F.col("location").isNotNull() & F.col("date").isNotNull())


def keyed_rows_with_day(panel: DataFrame) -> DataFrame:
    """Drop rows with null keys and add a calendar ``day`` column."""
    return drop_null_keys(panel).withColumn("day", truncate_to_day(F.col("date")))


def report_counts(grouped: GroupedData) -> DataFrame:
    """Materialize each group's count of ``rows`` and an upper bound on its distinct ``days``."""
    row_count = F.count("*")
    span_days = (
        F.datediff(truncate_to_day(F.max("date")), truncate_to_day(F.min("date"))) + 1
    )
    return materialize(
        grouped.agg(
            row_count.alias("rows"), F.least(row_count, span_days).alias("days")
        )
    )


def has_many_duplicates(counts: DataFrame) -> bool:
    """Return whether :func:`report_counts` is well above two rows per location and day.

    One row per panel is expected. Heavily duplicated data is best pre-aggregated, because a sort
    has to buffer every duplicate.
    """
    return bool(counts.agg(F.sum("rows") > 3 * F.sum("days")).first()[0])


def daily_reports(
    panel: DataFrame, *columns: str, hot_locations: HotKeys | None = None
) -> DataFrame:
    """Deduplicate to one row per location and ``day``, taking the maximum of each column.

    If ``hot_locations`` is given, only those are pre-aggregated. All rows are then repartitioned by
    location and deduplicated in day order, so downstream windows reuse the shuffle and the sort.
    """

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        return df.groupBy(DAY_KEY).agg(*[F.max(name).alias(name) for name in columns])

    if hot_locations is None:
        return aggregate_by_day(keyed_rows_with_day(panel))

    location_window = Window.partitionBy("location").orderBy("day")
    same_day_window = location_window.rangeBetween(Window.currentRow, Window.currentRow)
    max_columns = [F.max(name).over(same_day_window).alias(name) for name in columns]
    is_duplicate = F.lag("day").over(location_window).eqNullSafe(F.col("day"))
    return (
        hot_locations.collapse(
            keyed_rows_with_day(panel).select(*DAY_KEY, *columns), aggregate_by_day
        )
        .repartition(shuffle_partitions(panel.sparkSession), "location")
        .select(*DAY_KEY, *max_columns, is_duplicate.alias("is_repeat"))
        .filter(~F.col("is_repeat"))
        .drop("is_repeat")
    )


def location_day_window() -> WindowSpec:
    """Return a per-location window ordered by day. Range frames are measured in calendar days."""
    return Window.partitionBy("location").orderBy(F.unix_date("day"))
