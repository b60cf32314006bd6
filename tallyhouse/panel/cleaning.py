"""Clean and merge both daily panels into one table with one row per location and day.

Canonical names are resolved on a small frequency table of distinct location labels. The reports
themselves only need a lookup join on their label.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import truncate_to_day
from tallyhouse.operators.cleaning import normalize_nulls
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.folders import materialize, temporary_results
from tallyhouse.sources.tables import Namespace

CLEANED_PANEL = "cleaned_panel"
UNMATCHED_REPORTS = "unplaced_reports"

_LABEL_COLUMNS = ["iso_code", "continent", "location"]
_METRIC_COLUMNS = [
    *["population", "total_cases", "new_cases", "total_deaths", "new_deaths"],
    *["new_vaccinations", "people_fully_vaccinated"],
]


def store_cleaned_panel(
    namespace: Namespace, deaths: DataFrame, vaccinations: DataFrame
) -> DataFrame:
    """Save and read back each metric's maximum per location and day, with source row counts.

    Locations that differ only in case or surrounding spaces take their most frequent spelling.
    A missing location is filled with the most frequent one for its ISO code. ISO code and continent
    are the location's mode, with ties broken by the smallest value. Reports still missing a location
    or date are quarantined unchanged, with their source table name. Both tables are overwritten.
    """
    deaths = deaths.withColumn("source_table", F.lit("daily_deaths"))
    vaccinations = vaccinations.withColumn("source_table", F.lit("daily_vaccinations"))
    reports = deaths.unionByName(vaccinations, allowMissingColumns=True)
    source = F.col("source_table")
    day = truncate_to_day(F.col("date")).alias("day")
    with temporary_results(namespace.spark):
        labelled = reports.withColumn("label", F.struct(_LABEL_COLUMNS))
        resolved = lookup_join(
            labelled, materialize(_resolve_locations(labelled)), ["label"]
        )
        is_valid = F.isnotnull("place") & F.isnotnull("date")
        namespace.save(
            UNMATCHED_REPORTS, resolved.filter(~is_valid).drop("label", "place")
        )
        daily_df = (
            resolved.filter(is_valid)
            .groupBy("place.location", day, "place.iso_code", "place.continent")
            .agg(
                *[F.max(name).alias(name) for name in _METRIC_COLUMNS],
                F.count_if(source == "daily_deaths").alias("deaths_rows"),
                F.count_if(source == "daily_vaccinations").alias("vaccination_rows"),
            )
        )
        return namespace.save(CLEANED_PANEL, daily_df)


def _resolve_locations(reports: DataFrame) -> DataFrame:
    """Map each ``label`` to its canonical ``place``, omitting labels that cannot be resolved."""
    counts = reports.groupBy("label").count()
    trimmed = counts.withColumns(
        {name: F.trim(F.col("label")[name]) for name in _LABEL_COLUMNS}
    )
    labels = materialize(
        normalize_nulls(trimmed).withColumn("folded", F.lower("location"))
    )

    canonical_names = _mode_per_key(labels, "folded", "location")
    normalized = labels.drop("location").join(canonical_names, "folded")
    names_by_code = _mode_per_key(normalized, "iso_code", "location")
    imputed = (
        labels.filter(F.isnull("location"))
        .drop("location")
        .join(names_by_code, "iso_code")
    )
    resolved = materialize(normalized.unionByName(imputed))

    mapping = resolved.select("label", "location")
    for name in ("iso_code", "continent"):
        mapping = mapping.join(
            _mode_per_key(resolved, "location", name), "location", "left"
        )
    return mapping.select("label", F.struct(_LABEL_COLUMNS).alias("place"))


def _mode_per_key(df: DataFrame, key: str, column: str) -> DataFrame:
    counts = (
        df.dropna(subset=[key, column])
        .groupBy(key, column)
        .agg(F.sum("count").alias("uses"))
    )
    return counts.groupBy(key).agg(
        F.min(F.struct(-F.col("uses"), column))[column].alias(column)
    )
