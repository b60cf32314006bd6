"""Entry points that run each panel job with default arguments on the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.panel import (
    audits,
    cleaning,
    coverage,
    reports,
    revisions,
    trends,
    views,
)
from tallyhouse.sources.datasets import read_table
from tallyhouse.sources.tables import Namespace


def death_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case fatality rate by date for locations whose name contains India."""
    return reports.death_percent(_read_deaths(spark, data_dir))


def infected_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return India's cumulative cases as a percentage of its population, by date."""
    return reports.infected_percent(_read_deaths(spark, data_dir))


def peak_infection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak case count and infection rate per location."""
    return reports.peak_infection(_read_deaths(spark, data_dir))


def infection_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all locations by peak infection rate."""
    return reports.infection_rank(_read_deaths(spark, data_dir))


def peak_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak death count per country."""
    return reports.peak_deaths(_read_deaths(spark, data_dir))


def death_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's peak death count as a percentage of its population."""
    return reports.death_share(_read_deaths(spark, data_dir))


def continent_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cases per continent, using the dashboard's column name ``total_death_count``."""
    return reports.continent_totals(_read_deaths(spark, data_dir))


def continent_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum deaths per continent."""
    return reports.continent_totals(_read_deaths(spark, data_dir), measure="new_deaths")


def global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return global cases, deaths and case fatality rate."""
    return reports.global_totals(_read_deaths(spark, data_dir))


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return global cases, deaths and case fatality rate for each date."""
    return reports.global_totals(_read_deaths(spark, data_dir), by=["date"])


def rolling_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running dose totals over the dates present in both panels."""
    return coverage.rolling_doses(*_read_panels(spark, data_dir))


def dose_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's peak running dose total as a percentage of its population."""
    return coverage.dose_coverage(*_read_panels(spark, data_dir))


def coverage_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return countries whose dose count exceeds their population."""
    return coverage.coverage_outliers(*_read_panels(spark, data_dir))


def full_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak count and percentage of fully vaccinated people per country."""
    return coverage.full_coverage(*_read_panels(spark, data_dir))


def coverage_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot full vaccination coverage per country to a temporary table and read it back."""
    return coverage.coverage_snapshot(*_read_panels(spark, data_dir))


def coverage_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each case report to the latest vaccination count on or before its date."""
    return coverage.coverage_asof(*_read_panels(spark, data_dir))


def coverage_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which each country reached 10, 25, 50 and 70 percent coverage."""
    return coverage.coverage_milestones(*_read_panels(spark, data_dir))


def fatality_by_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case fatality rate by continent and vaccination coverage band."""
    return coverage.fatality_by_coverage(*_read_panels(spark, data_dir))


def latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest non-null value of each measure per location."""
    return trends.latest_status(*_read_panels(spark, data_dir))


def daily_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by infection rate for each day."""
    return trends.daily_rank(_read_deaths(spark, data_dir))


def calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add rows for missing days and forward-fill the cumulative totals."""
    return trends.calendar_fill(_read_deaths(spark, data_dir))


def rolling_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 14-day cases, deaths and incidence per location and day."""
    return trends.rolling_incidence(_read_deaths(spark, data_dir))


def weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly cases, week-over-week growth and test positivity rate."""
    return trends.weekly_growth(*_read_panels(spark, data_dir))


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return monthly country, continent and world totals, partitioned by month."""
    return trends.publish_monthly_rollup(
        Namespace.fresh(spark), _read_deaths(spark, data_dir)
    )


def waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained periods of high incidence in each country."""
    return trends.waves(_read_deaths(spark, data_dir))


def case_death_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between cases and deaths at lags of up to four weeks."""
    return trends.case_death_lag(_read_deaths(spark, data_dir))


def join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate join keys and unmatched rows in both panels, per location."""
    return audits.join_audit(*_read_panels(spark, data_dir))


def cumulative_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a cumulative total decreases or is inconsistent with the daily counts."""
    return audits.cumulative_audit(*_read_panels(spark, data_dir))


def subtotal_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published subtotals against the sums of their member countries."""
    return audits.subtotal_audit(_read_deaths(spark, data_dir))


def merge_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the revision feed into a stored copy of the panel and return the result."""
    panel = revisions.RevisedPanel(Namespace.fresh(spark))
    panel.create(_read_deaths(spark, data_dir))
    panel.merge(read_table(spark, data_dir, "daily_revisions"))
    return panel.rows().drop("issued_at")


def refresh_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return monthly continent totals before and after applying the revision feed."""
    totals = revisions.MonthlyTotals(
        Namespace.fresh(spark), _read_deaths(spark, data_dir)
    )
    totals.create()
    totals.refresh(read_table(spark, data_dir, "daily_revisions"))
    return totals.rows()


def cleaned_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both panels to one table with normalized names and one row per location and day."""
    return cleaning.store_cleaned_panel(
        Namespace.fresh(spark), *_read_panels(spark, data_dir)
    )


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each revised report with its validity interval."""
    history = revisions.revision_history(read_table(spark, data_dir, "daily_revisions"))
    return Namespace.fresh(spark).save("revision_history", history)


def _read_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_deaths")


def _read_panels(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return _read_deaths(spark, data_dir), read_table(
        spark, data_dir, "daily_vaccinations"
    )
