"""Apply the change feed of late, corrected and deleted daily reports.

Revisions can be duplicated or arrive out of order. For each location and date, the latest
``issued_at`` takes precedence, then the highest ID, so results do not depend on arrival order.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.dates import to_month_partition, truncate_to_month
from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.operators.cleaning import latest_per_key
from tallyhouse.operators.ordered import next_value, with_group_windows, row_number
from tallyhouse.operators.skew import find_hot_keys, lookup_join
from tallyhouse.panel.days import REPORT_KEY, drop_null_keys, filter_non_null_continent
from tallyhouse.sources.folders import Scratch, materialize, temporary_results
from tallyhouse.sources.tables import BATCH_ID, Namespace

MONTH = "report_month"

_MEASURES = ("reports", "cases", "deaths")

_STORED_PANEL_SCHEMA = schemas.build_schema(
    **{name: schemas.DAILY_DEATHS[name].dataType for name in schemas.REPORT_COLUMNS},
    revision_id=schemas.LONG,
    issued_at=schemas.TIMESTAMP,
).add(MONTH, "integer")


def with_month(reports: DataFrame) -> DataFrame:
    """Add the month partition column used by stored panels."""
    return reports.withColumn(MONTH, to_month_partition(F.col("date")))


def collect_month_partitions(reports: DataFrame) -> list[int]:
    """Collect the distinct month partition values. The date range bounds the result size."""
    return [
        row[MONTH] for row in with_month(reports).select(MONTH).distinct().collect()
    ]


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision for each location and date, including deletes."""
    return latest_per_key(
        drop_null_keys(revisions), REPORT_KEY, ["issued_at", "revision_id"]
    )


@dataclass(frozen=True)
class RevisedPanel:
    """A merge target table holding the panel columns that revisions can update.

    It is partitioned by month, and a merge overwrites only the affected partitions. Deletes are
    kept in a tombstone table, so a late-arriving older revision cannot restore a deleted report.
    """

    namespace: Namespace
    table: str = "revised_reports"

    @property
    def withdrawals(self) -> str:
        """Name of the tombstone table for delete revisions."""
        return f"{self.table}_withdrawals"

    @property
    def quarantine(self) -> str:
        """Name of the quarantine table for revisions with a null location or date."""
        return f"{self.table}_rejected"

    def create(self, reports: DataFrame | None = None) -> None:
        """Create any missing tables, initializing a new panel from ``reports`` if given."""
        self.namespace.create(self.withdrawals, schemas.DAILY_REVISIONS)
        self.namespace.create(self.quarantine, schemas.DAILY_REVISIONS)
        if reports is None:
            self.namespace.create(self.table, _STORED_PANEL_SCHEMA, MONTH)
        elif not self.namespace.exists(self.table):
            self.namespace.save(self.table, _partition_by_month(reports), MONTH)

    def rows(self) -> DataFrame:
        """Return the current reports. Unrevised rows have null ``revision_id`` and ``issued_at``."""
        return self.namespace.read(self.table).drop(MONTH)

    def merge(self, revisions: DataFrame) -> None:
        """Merge any subset of the feed. This is idempotent and safe to retry after a failure."""
        namespace = self.namespace
        revisions = revisions.select(schemas.DAILY_REVISIONS.names)
        null_key_rows = revisions.filter(
            F.col("location").isNull() | F.col("date").isNull()
        )
        namespace.append_missing(self.quarantine, null_key_rows, "revision_id")
        revisions = drop_null_keys(revisions)
        namespace.append_missing(
            self.withdrawals, revisions.filter(_is_delete()), "revision_id"
        )

        months = collect_month_partitions(revisions)
        is_affected_month = F.col(MONTH).isin(months)
        is_original = F.col("revision_id").isNull()
        existing = namespace.read(self.table).filter(is_affected_month)
        tombstones = with_month(namespace.read(self.withdrawals)).filter(
            is_affected_month
        )
        applied_upserts = existing.filter(~is_original).withColumn(
            "change_kind", F.lit("upsert")
        )
        candidates = (
            applied_upserts.unionByName(tombstones).drop(MONTH).unionByName(revisions)
        )

        with Scratch(namespace.spark) as scratch:
            latest = scratch.keep(latest_revisions(candidates))
            originals = existing.filter(is_original).drop(MONTH)
            unchanged = lookup_join(
                originals, latest.select(REPORT_KEY), REPORT_KEY, "left_anti"
            )
            merged = unchanged.unionByName(
                latest.filter(~_is_delete()).drop("change_kind")
            )
            namespace.save_partitions(
                self.table, _partition_by_month(merged), MONTH, covering=months
            )


@dataclass(frozen=True)
class MonthlyTotals:
    """A table of case and death totals per continent and month, before and after revisions.

    New revisions are first appended to a log as a numbered batch. The totals record the last
    applied batch ID as a checkpoint, so a refresh after a failure applies only the pending batches.
    """

    namespace: Namespace
    deaths: DataFrame
    table: str = "monthly_totals"

    @property
    def log(self) -> str:
        """Name of the log table of ingested revisions."""
        return f"{self.table}_revisions"

    def create(self) -> None:
        """Create the revision log and the baseline totals if they do not exist."""
        self.namespace.create_batched(self.log, schemas.DAILY_REVISIONS)
        if not self.namespace.exists(self.table):
            agg_exprs = [
                sum_or_zero(measure).alias(f"{measure}_{suffix}")
                for measure in _MEASURES
                for suffix in ("before", "after")
            ]
            totals = (
                _monthly_deltas(self.deaths, 1)
                .groupBy("continent", "month")
                .agg(*agg_exprs)
            )
            self.namespace.save(
                self.table, totals.withColumn(BATCH_ID, F.lit(-1).cast("long"))
            )

    def rows(self) -> DataFrame:
        """Return totals for each continent and month with reports before or after revisions."""
        return self.namespace.read(self.table).drop(
            "reports_before", "reports_after", BATCH_ID
        )

    def refresh(self, revisions: DataFrame) -> None:
        """Incrementally apply any subset of the feed, in any order, summing only revised reports."""
        namespace = self.namespace
        incoming = latest_revisions(revisions.select(schemas.DAILY_REVISIONS.names))
        logged_ids = namespace.read(self.log).select("revision_id")
        batch_id = namespace.next_batch_id(self.log)
        namespace.save_batch(
            self.log, incoming.join(logged_ids, "revision_id", "left_anti"), batch_id
        )

        start_batch = namespace.next_batch_id(self.table)
        end_batch = namespace.next_batch_id(self.log)
        if start_batch == end_batch:
            return
        agg_exprs = []
        for measure in _MEASURES:
            before_col = f"{measure}_before"
            after_col = f"{measure}_after"
            updated_total = sum_or_zero(after_col) + sum_or_zero(measure)
            agg_exprs += [
                sum_or_zero(before_col).alias(before_col),
                updated_total.alias(after_col),
            ]
        with temporary_results(namespace.spark):
            totals = (
                namespace.read(self.table)
                .unionByName(self._differences(start_batch), allowMissingColumns=True)
                .groupBy("continent", "month")
                .agg(*agg_exprs, F.lit(end_batch - 1).cast("long").alias(BATCH_ID))
            )
            namespace.save(
                self.table, totals.filter("reports_before > 0 OR reports_after > 0")
            )

    def _differences(self, start_batch: int) -> DataFrame:
        """Return deltas (new minus already counted) for keys revised from ``start_batch`` on."""
        log = self.namespace.read(self.log)
        is_pending = F.col(BATCH_ID) >= start_batch
        pending = log.filter(is_pending)
        changed_keys = materialize(pending.select(REPORT_KEY).distinct())
        history = log.filter(~is_pending).join(changed_keys, REPORT_KEY, "left_semi")
        previous = materialize(latest_revisions(history))
        current = latest_revisions(previous.unionByName(pending))

        reports = drop_null_keys(self.deaths).select(
            "continent", *REPORT_KEY, "new_cases", "new_deaths"
        )
        newly_revised_keys = changed_keys.join(previous, REPORT_KEY, "left_anti")
        originals = lookup_join(reports, newly_revised_keys, REPORT_KEY, "left_semi")
        return (
            _monthly_deltas(current.filter(~_is_delete()), 1)
            .union(_monthly_deltas(previous.filter(~_is_delete()), -1))
            .union(_monthly_deltas(originals, -1))
        )


def revision_history(revisions: DataFrame) -> DataFrame:
    """Return every version of each report with its validity interval (SCD Type 2).

    A delete produces no output row, but consumes a version number and closes the previous interval.
    """
    feed = drop_null_keys(revisions).select(
        "revision_id",
        "issued_at",
        "change_kind",
        *REPORT_KEY,
        "new_cases",
        "new_deaths",
    )
    versions = with_group_windows(
        feed.distinct(),
        REPORT_KEY,
        ["issued_at", "revision_id"],
        {"version_no": row_number(), "valid_to": next_value(F.col("issued_at"))},
        hot=find_hot_keys(feed, REPORT_KEY),
    )
    return versions.filter(~_is_delete()).select(
        "revision_id",
        *REPORT_KEY,
        "version_no",
        "new_cases",
        "new_deaths",
        F.col("issued_at").alias("valid_from"),
        "valid_to",
    )


def _is_delete() -> Column:
    return F.col("change_kind") == "delete"


def _partition_by_month(reports: DataFrame) -> DataFrame:
    """Conform to the table schema and rebalance by month to write few, evenly sized files."""
    return with_month(reports).to(_STORED_PANEL_SCHEMA).hint("rebalance", MONTH)


def _monthly_deltas(reports: DataFrame, sign: int) -> DataFrame:
    """Return each report's delta to its monthly totals. ``sign`` is 1 to add or -1 to retract."""
    valid_reports = filter_non_null_continent(reports).filter(F.col("date").isNotNull())
    deltas = F.lit(sign), sign * F.col("new_cases"), sign * F.col("new_deaths")
    month = truncate_to_month(F.col("date"))
    return valid_reports.select("continent", month, *deltas).toDF(
        "continent", "month", *_MEASURES
    )
