"""End-to-end panel analysis pipeline, from two folders of CSV files to the dashboard."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.panel import coverage, reports
from tallyhouse.panel.views import publish_views
from tallyhouse.sources.delimited import CsvFormat
from tallyhouse.sources.loading import DEATHS_FEED, VACCINATIONS_FEED, load_folder
from tallyhouse.sources.tables import Namespace

INFECTION_RANK = "infection_rank"
DOSE_COVERAGE = "dose_coverage"

# Maps each view to the source columns for the dashboard's amount and percentage.
_HEADLINE_METRICS = {
    "india_death_percent": ("total_deaths", "death_percent"),
    "india_infected_percent": ("total_cases", "infected_percentage"),
    "countries_highest_infected": (
        "highest_infection_count",
        "infected_population_percentage",
    ),
    "countries_highest_death_count": ("total_death_count",),
    "continents_death_count": ("total_death_count",),
    "global_cases": ("total_cases", "death_percentage"),
    "countries_vaccinated_percentage": (
        "count_of_fully_vaccinated",
        "vaccinated_percentage",
    ),
}

_DASHBOARD_METRICS_SCHEMA = schemas.build_schema(
    continent=schemas.TEXT,
    location=schemas.TEXT,
    date=schemas.TIMESTAMP,
    population=schemas.LONG,
    amount=schemas.LONG,
    percentage=schemas.DOUBLE,
)


def run_exploration(
    namespace: Namespace,
    deaths_folder: str,
    vaccinations_folder: str,
    strict: bool = False,
    csv_format: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Load both feeds, save the reports, publish the views and return the :func:`dashboard`.

    Every step overwrites its previous output, so the job is safe to rerun after a failure.
    """
    deaths, vaccinations = (
        load_folder(namespace, replace(feed, form=csv_format), folder, strict)
        for feed, folder in (
            (DEATHS_FEED, deaths_folder),
            (VACCINATIONS_FEED, vaccinations_folder),
        )
    )
    namespace.save(INFECTION_RANK, reports.infection_rank(deaths))
    namespace.save(DOSE_COVERAGE, coverage.dose_coverage(deaths, vaccinations))
    coverage.coverage_snapshot(deaths, vaccinations)
    publish_views(namespace)
    return dashboard(namespace)


def dashboard(namespace: Namespace) -> DataFrame:
    """Union all published views into a common schema, filling missing columns with null."""

    def read_view_metrics(view_name: str) -> DataFrame:
        renames = dict(zip(_HEADLINE_METRICS[view_name], ("amount", "percentage")))
        df = (
            namespace.read(view_name)
            .withColumnsRenamed(renames)
            .to(_DASHBOARD_METRICS_SCHEMA)
        )
        return df.select(F.lit(view_name).alias("view_name"), "*")

    return reduce(DataFrame.union, map(read_view_metrics, _HEADLINE_METRICS))
