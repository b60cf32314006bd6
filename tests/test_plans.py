"""Physical plan checks for scalability: shuffle counts, predicate pushdown and column pruning."""

import re

import pytest

from tallyhouse.housing import queries as housing
from tallyhouse.panel import queries as panel
from tallyhouse.panel.views import publish_views
from tallyhouse.sources.datasets import TABLE_SCHEMAS
from tests.support import get_physical_plan, settings

# Maximum number of shuffles allowed per job when no input is small enough to broadcast.
EXPECTED_SHUFFLE_COUNTS = {
    panel.death_percent: 1,
    panel.peak_infection: 2,
    panel.daily_totals: 1,
    panel.dose_coverage: 4,
    panel.full_coverage: 4,
    panel.coverage_asof: 1,
    panel.latest_status: 1,
    panel.fatality_by_coverage: 3,
    panel.calendar_fill: 2,
    panel.waves: 2,
    panel.case_death_lag: 2,
    panel.join_audit: 2,
    panel.cumulative_audit: 1,
    panel.subtotal_audit: 2,
    housing.real_nulls: 0,
    housing.date_conversions: 0,
    housing.owner_address_parts: 0,
    housing.cleaned_preview: 2,
    housing.find_duplicates: 3,
    housing.column_profile: 2,
    housing.repeat_sales: 2,
    housing.owner_holdings: 2,
}


@pytest.mark.parametrize("job", EXPECTED_SHUFFLE_COUNTS, ids=lambda job: job.__name__)
def test_plan_has_bounded_shuffles_and_no_python_udfs_or_nested_loops(
    spark, sample_dir, job
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(job(spark, sample_dir))
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))
        <= EXPECTED_SHUFFLE_COUNTS[job]
    )
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|Broadcast", plan)


def test_location_filter_is_pushed_down_and_columns_are_pruned(spark, sample_dir):
    plan = get_physical_plan(panel.infected_percent(spark, sample_dir))
    assert re.search(r"PushedFilters: .*In\(location", plan)
    columns = "location:string,date:timestamp_ntz,population:bigint,total_cases:bigint"
    assert f"ReadSchema: struct<{columns}>" in plan


def test_dose_coverage_scans_only_seven_columns(spark, sample_dir):
    scans = re.findall(
        "ReadSchema: (.*)", get_physical_plan(panel.dose_coverage(spark, sample_dir))
    )
    assert sorted(scan.count(":") for scan in scans) == [3, 4]


@pytest.mark.parametrize("view", ["india_death_percent", "india_infected_percent"])
def test_date_filter_is_pushed_down_through_sorted_view(
    spark, namespace, sample_dir, view
):
    for table in ("daily_deaths", "daily_vaccinations"):
        namespace.create(table, TABLE_SCHEMAS[table])
    publish_views(namespace)
    for df in (namespace.read(view), panel.death_percent(spark, sample_dir)):
        plan = get_physical_plan(df.where("date > TIMESTAMP_NTZ '2021-01-01'"))
        assert re.search(r"PushedFilters: .*GreaterThan\(date", plan)


def test_find_duplicates_sorts_only_records_with_duplicate_keys(spark, sample_dir):
    plan = get_physical_plan(housing.find_duplicates(spark, sample_dir)).split("\n\n")[
        0
    ]
    assert (
        re.search("Window.*Exchange.*LeftSemi", plan, re.DOTALL)
        and "LeftAnti" not in plan
    )
