"""Streaming jobs converge to the batch result despite out-of-order data and a mid-run crash."""

import random
import re
import time
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tallyhouse import schemas
from tallyhouse.housing.duckdb_sql import CLEANED_RECORDS
from tallyhouse.panel.duckdb_sql import FULL_COVERAGE
from tallyhouse.sources.datasets import TABLE_SCHEMAS
from tallyhouse.sources.folders import shared_root, list_subfolders
from tallyhouse.sources.tables import Namespace
from tallyhouse.streaming import duckdb_sql, panels, queries, sales
from tallyhouse.streaming.sink import Sink
from tests.support import (
    SimulatedCrash,
    create_arrow_table,
    assert_rows_equal,
    get_physical_plan,
    run_sql,
    fetch_sql_rows,
    collect_tuples,
)


class CrashBeforeCommitSink(Sink):
    """Sink that crashes after writing a micro-batch, before Spark commits it to the checkpoint."""

    def start(self, stream, output_mode, write_batch):
        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise SimulatedCrash("stopped on purpose")

        return super().start(stream, output_mode, write_and_crash)


class LandingZone:
    """Input directories for file-based streaming sources."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.files = 0

    def deliver(self, name, table):
        self.files += 1
        (self.folder / name).mkdir(exist_ok=True)
        pq.write_table(table, self.folder / name / f"{self.files}.parquet")

    def run(self, job, sink, *sources):
        streams = [
            self.spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(
                str(self.folder / name)
            )
            for name in sources
        ]
        job(*streams, sink).awaitTermination()


@pytest.fixture
def inbox(spark, tmp_path):
    return LandingZone(spark, tmp_path)


def deliver_batches_with_replay(inbox, namespace, data_dir, job, *sources):
    """Deliver rows in three random batches, crashing on the second to force a replay."""
    rng = random.Random(4)
    sink = Sink(namespace, "maintained")
    tables = {name: pq.read_table(f"{data_dir}/{name}.parquet") for name in sources}
    indices = {
        name: rng.sample(range(len(table)), len(table))
        for name, table in tables.items()
    }
    for batch_index in range(3):
        for name, table in tables.items():
            inbox.deliver(name, table.take(indices[name][batch_index::3]))
        if batch_index == 1:
            with pytest.raises(Exception, match="on purpose"):
                inbox.run(job, CrashBeforeCommitSink(namespace, sink.table), *sources)
        else:
            inbox.run(job, sink, *sources)
    return sink.rows()


@pytest.mark.parametrize(
    ("job", "sources", "sql"),
    [
        (panels.keep_weekly_totals, ["daily_deaths"], duckdb_sql.WEEKLY_TOTALS),
        (
            panels.keep_full_coverage,
            ["daily_deaths", "daily_vaccinations"],
            FULL_COVERAGE,
        ),
        (panels.keep_rolling_doses, ["daily_vaccinations"], duckdb_sql.ROLLING_DOSES),
        (
            panels.keep_latest_revisions,
            ["daily_revisions"],
            duckdb_sql.LATEST_REVISIONS,
        ),
        (sales.keep_cleaned_sales, ["housing_staging"], CLEANED_RECORDS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_converges_to_batch_result(inbox, namespace, odd_dir, job, sources, sql):
    result_df = deliver_batches_with_replay(inbox, namespace, odd_dir, job, *sources)
    columns, expected = run_sql(odd_dir, sql)
    assert_rows_equal(result_df.select(*dict(columns)), expected)


def assert_sales_deduplicated(actual, data_dir):
    ids_by_key = {
        sale[:5]: sale[5] for sale in fetch_sql_rows(data_dir, duckdb_sql.UNIQUE_SALES)
    }
    assert_rows_equal([sale[:5] for sale in actual], ids_by_key)
    assert all(sale[5] in ids_by_key[sale[:5]] for sale in actual)


def test_each_sale_is_emitted_once(spark, data_dir):
    assert_sales_deduplicated(
        collect_tuples(queries.unique_sales(spark, data_dir)), data_dir
    )


def test_late_duplicates_are_dropped(inbox, namespace, odd_dir):
    job = sales.keep_unique_sales
    result_df = deliver_batches_with_replay(
        inbox, namespace, odd_dir, job, "housing_staging"
    )
    assert_sales_deduplicated(collect_tuples(result_df.drop("batch_id")), odd_dir)


def test_late_address_backfills_record_without_rewriting_finalized_records(
    inbox, namespace
):
    sink = Sink(namespace, "cleaned")

    def ingest_and_get_city(*rows):
        records = [
            dict(zip(["uniqueid", "parcelid", "propertyaddress"], row)) for row in rows
        ]
        inbox.deliver(
            "housing_staging", create_arrow_table(schemas.HOUSING_STAGING, records)
        )
        inbox.run(sales.keep_cleaned_sales, sink, "housing_staging")
        return sink.rows().filter("uniqueid = '1'").first().property_city

    # These addresses are synthetic.
    assert ingest_and_get_city(("1", "A", ""), ("2", "B", "9 ELM RD, BRAY")) is None
    finalized_files = {path for path in sink.rows().inputFiles() if "batch_0" in path}
    assert ingest_and_get_city(("3", "A", "1 OAK ST, ALTON")) == "ALTON"
    assert finalized_files and finalized_files <= set(sink.rows().inputFiles())


@pytest.mark.parametrize(
    ("job", "sources", "table", "cells"),
    [
        (panels.keep_rolling_doses, ["daily_vaccinations"], "kept", 2),
        (
            panels.keep_full_coverage,
            ["daily_deaths", "daily_vaccinations"],
            "kept_days",
            1,
        ),
    ],
    ids=["doses", "coverage"],
)
def test_late_row_rewrites_only_affected_partitions_and_leaves_no_temp_dirs(
    spark, at_scale, inbox, namespace, job, sources, table, cells
):
    def ingest_and_list_partitions(locations, months):
        rows = [
            {
                "continent": "Asia",
                "location": location,
                "date": datetime(2021, month, 1),
                "new_vaccinations": 1,
            }
            for location in locations
            for month in months
        ]
        for name in sources:
            inbox.deliver(name, create_arrow_table(TABLE_SCHEMAS[name], rows))
        inbox.run(job, Sink(namespace, "kept", buckets=3), *sources)
        return {path.rpartition("/")[0] for path in namespace.read(table).inputFiles()}

    initial_temp_dirs = list_subfolders(spark, shared_root(spark))
    before = ingest_and_list_partitions("ABCDEFGHIJKL", [1, 2, 3])
    assert (
        len(before) == 9 and len(before - ingest_and_list_partitions("A", [2])) == cells
    )
    assert list_subfolders(spark, shared_root(spark)) == initial_temp_dirs


def deliver_and_update_coverage(inbox, sink, death_rows, vaccination_rows):
    """Deliver synthetic death and vaccination rows, then update the coverage table."""
    batches = {
        "daily_deaths": (["location", "date", "continent", "population"], death_rows),
        "daily_vaccinations": (
            ["location", "date", "people_fully_vaccinated"],
            vaccination_rows,
        ),
    }
    for name, (columns, rows) in batches.items():
        inbox.deliver(
            name,
            create_arrow_table(
                TABLE_SCHEMAS[name], [dict(zip(columns, row)) for row in rows]
            ),
        )
    inbox.run(panels.keep_full_coverage, sink, *batches)


def test_batch_with_many_duplicates_is_preaggregated_before_sort(
    inbox, namespace, monkeypatch
):
    distinct_days = panels._distinct_days
    input_counts = []

    def spy_distinct_days(days_df):
        input_counts.append(days_df.count())
        return distinct_days(days_df)

    monkeypatch.setattr(panels, "_distinct_days", spy_distinct_days)
    sink = Sink(namespace, "kept")
    day = datetime(2021, 1, 1)
    deliver_and_update_coverage(
        inbox,
        sink,
        [("A", day, "Asia", 10)] * 9,
        [("A", day, count) for count in range(9)],
    )
    assert input_counts == [2]
    assert_rows_equal(sink.rows(), [("Asia", "A", 8, 10, 80.0)])


def test_incoming_days_are_merged_and_written_in_one_shuffle(
    inbox, namespace, monkeypatch
):
    save_partitions = Namespace.save_partitions
    plans = []

    def spy_save_partitions(self, table, df, *args):
        plans.append(get_physical_plan(df))
        save_partitions(self, table, df, *args)

    monkeypatch.setattr(Namespace, "save_partitions", spy_save_partitions)
    day = datetime(2021, 1, 1)
    deliver_and_update_coverage(
        inbox, Sink(namespace, "kept"), [("A", day, "Asia", 10)], [("A", day, 1)]
    )
    [plan] = plans
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1


def test_coverage_deduplicates_days_and_handles_nulls(inbox, namespace, either_scale):
    sink = Sink(namespace, "kept")
    first = datetime(2021, 1, 1)
    noon = datetime(2021, 1, 1, 12)
    later = datetime(2021, 2, 1)
    death_rows = [
        ("A", first, "Asia", 100),
        ("A", first, "Asia", None),
        ("A", later, "", 0),
        ("B", first, "Asia", 10),
        ("C", first, "Asia", 10),
    ]
    invalid_rows = [
        (None, first, "Asia", 1),
        ("A", None, "Asia", 1),
        ("A", first, None, 1),
    ]
    vaccination_rows = [("A", first, count) for count in (None, *range(9))]
    vaccination_rows += [
        ("B", first, None),
        ("C", noon, 1),
        (None, first, 99),
        ("A", None, 99),
    ]
    deliver_and_update_coverage(
        inbox, sink, death_rows * 2 + invalid_rows, vaccination_rows
    )
    deliver_and_update_coverage(inbox, sink, invalid_rows, [])
    deliver_and_update_coverage(
        inbox, sink, death_rows[:1], [("A", first, 3), ("A", later, 50)]
    )

    assert_rows_equal(
        sink.rows(),
        [
            ("Asia", "A", 8, 100, 8.0),
            ("Asia", "A", 8, None, None),
            ("", "A", 50, 0, None),
            ("Asia", "B", None, 10, None),
        ],
    )
    peaks = [("A", first, 8), ("A", later, 50), ("B", first, None), ("C", noon, 1)]
    assert_rows_equal(
        namespace.read("kept_days").drop("cell"),
        [(*row, None) for row in death_rows]
        + [(location, date, None, None, peak) for location, date, peak in peaks],
    )
