"""Revision and change feeds merge to the same result regardless of batching, replays or crashes."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.housing.changes import CleanedSalesTable
from tallyhouse.housing.duckdb_sql import MERGE_CHANGES
from tallyhouse.panel import revisions
from tallyhouse.panel.duckdb_sql import MERGE_REVISIONS, REFRESH_TOTALS
from tallyhouse.sources.datasets import read_table
from tallyhouse.sources.tables import Namespace
from tests.support import assert_matches_sql, assert_rows_equal, create_df, stop_at


class TestRevisedPanel:
    @pytest.fixture
    def feed(self, spark, odd_dir):
        return read_table(spark, odd_dir, "daily_revisions")

    @pytest.fixture
    def panel(self, spark, namespace, odd_dir):
        panel = revisions.RevisedPanel(namespace)
        panel.create(read_table(spark, odd_dir, "daily_deaths"))
        return panel

    def test_merge_handles_out_of_order_batches_and_replay(
        self, panel, feed, namespace, odd_dir
    ):
        is_recent = F.dayofmonth("issued_at") > 2
        for batch_df in (feed.filter(is_recent), feed.filter(~is_recent)):
            panel.merge(batch_df)
        assert_matches_sql(panel.rows().drop("issued_at"), odd_dir, MERGE_REVISIONS)
        panel.merge(feed)
        assert_matches_sql(panel.rows().drop("issued_at"), odd_dir, MERGE_REVISIONS)
        null_key_df = feed.filter("location IS NULL OR date IS NULL").distinct()
        assert_rows_equal(namespace.read(panel.quarantine), null_key_df)

    def test_merge_recovers_from_partial_partition_swap(self, panel, feed, odd_dir):
        swap_partitions = Namespace._point_partitions

        def swap_first_partition(namespace, table, column, locations):
            swap_partitions(namespace, table, column, dict([min(locations.items())]))

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(Namespace, "_point_partitions", swap_first_partition)
            panel.merge(feed)
        panel.merge(feed)
        assert_matches_sql(panel.rows().drop("issued_at"), odd_dir, MERGE_REVISIONS)

    def test_merge_rewrites_only_affected_month_partitions(self, panel, feed):
        files_before = set(panel.rows().inputFiles())
        panel.merge(feed.filter(F.month("date") == 12))
        replaced_files = files_before - set(panel.rows().inputFiles())
        assert replaced_files and all("=202012/" in path for path in replaced_files)


def test_totals_refresh_handles_disjoint_batches_and_crash(spark, namespace, odd_dir):
    feed_df = read_table(spark, odd_dir, "daily_revisions")
    totals = revisions.MonthlyTotals(
        namespace, read_table(spark, odd_dir, "daily_deaths")
    )
    totals.create()
    totals.refresh(feed_df.filter("revision_id % 3 = 0"))
    with stop_at(Namespace, "save"):
        totals.refresh(feed_df.filter("revision_id % 3 = 1"))
    for batch_df in (feed_df.filter("revision_id % 3 = 2"), feed_df.limit(0), feed_df):
        totals.refresh(batch_df)
        assert_matches_sql(totals.rows(), odd_dir, REFRESH_TOTALS)


class TestCleanedSales:
    def test_merge_handles_out_of_order_batches_crash_and_replay(
        self, spark, namespace, odd_dir
    ):
        feed_df = read_table(spark, odd_dir, "housing_changes")
        is_recent = F.dayofmonth("changed_at") > 2
        sales = CleanedSalesTable(namespace)
        sales.create(read_table(spark, odd_dir, "housing_staging"))
        with stop_at(Namespace, "append"):
            sales.merge(feed_df.filter(is_recent))
        for batch_df in (feed_df.filter(is_recent), feed_df.filter(~is_recent)):
            sales.merge(batch_df)
        assert_matches_sql(sales.rows(), odd_dir, MERGE_CHANGES)
        sales.merge(feed_df)
        assert_matches_sql(sales.rows(), odd_dir, MERGE_CHANGES)
        missing_id_df = feed_df.filter("coalesce(lower(uniqueid), '') IN ('', 'null')")
        quarantined_df = namespace.read(sales.quarantine)
        assert_rows_equal(
            quarantined_df.select("change_id"),
            missing_id_df.select("change_id").distinct(),
        )

    def test_imputed_address_is_cleared_when_source_record_is_deleted(
        self, spark, namespace
    ):
        # The records and the address are synthetic.
        records = [
            {"uniqueid": "1", "parcelid": "A", "propertyaddress": "1 OAK ST, ALTON"},
            {"uniqueid": "2", "parcelid": "A"},
        ]
        deletion = (1, datetime(2020, 1, 1), "delete", "1")
        sales = CleanedSalesTable(namespace)
        sales.create(create_df(spark, schemas.HOUSING_STAGING, records))
        assert_rows_equal(sales.rows().select("property_city"), [("ALTON",)] * 2)
        sales.merge(create_df(spark, schemas.HOUSING_CHANGES, [deletion]))
        assert_rows_equal(
            sales.rows().select("uniqueid", "property_city"), [("2", None)]
        )

    def test_single_upsert_rewrites_only_one_bucket(self, spark, namespace):
        records = [(str(i), f"P{i}") for i in range(40)]
        CleanedSalesTable(namespace, buckets=5).create(
            create_df(spark, schemas.HOUSING_STAGING, records)
        )
        sales = CleanedSalesTable(namespace)
        before = set(sales.rows().inputFiles())
        sales.merge(
            create_df(
                spark,
                schemas.HOUSING_CHANGES,
                [(1, datetime(2020, 1, 1), "upsert", "7", "P7")],
            )
        )
        after = set(sales.rows().inputFiles())
        assert (
            len(before) == 5 and len(before - after) == 1 and sales.rows().count() == 40
        )
        assert len({path.split("/")[-2] for path in before ^ after}) == 1
