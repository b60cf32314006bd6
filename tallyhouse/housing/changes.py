"""Merge inserts, updates and deletes into a persisted table of cleaned sale records.

A change can delete the record whose address was used to fill others, or add a better fill value.
The table therefore stores each record's original address alongside the filled one, so fills can be
recomputed. It is hash-partitioned by parcel, and a merge rewrites only the affected buckets.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.housing import cleaning
from tallyhouse.operators.cleaning import (
    missing_rows_with_fill_values,
    latest_per_key,
    normalize_nulls,
)
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.folders import materialize, temporary_results
from tallyhouse.sources.tables import Namespace

_RECORDED_ADDRESS_COLUMN = "recorded_address"
_BUCKET_COLUMN = "parcel_bucket"


@dataclass(frozen=True)
class CleanedSalesTable:
    """A persisted table of cleaned sale records that supports incremental merges.

    ``buckets`` only takes effect at table creation. Aim for a few hundred megabytes per bucket.
    """

    namespace: Namespace
    table: str = "current_sales"
    buckets: int = 16

    @property
    def applied(self) -> str:
        """Name of the table that tracks which changes have been merged."""
        return f"{self.table}_applied"

    @property
    def quarantine(self) -> str:
        """Name of the table that holds changes rejected for a missing ``uniqueid``."""
        return f"{self.table}_rejected"

    def create(self, staging_df: DataFrame) -> None:
        """Clean and save the staged records if the table does not already exist."""
        self.namespace.create(self.quarantine, schemas.HOUSING_CHANGES)
        self.namespace.create(
            self.applied,
            schemas.build_schema(
                change_id=schemas.LONG,
                changed_at=schemas.TIMESTAMP,
                uniqueid=schemas.TEXT,
            ),
        )
        if not self.namespace.exists(self.table):
            records = self._bucketed(cleaning.fill_addresses(_parse(staging_df)))
            self.namespace.save(
                self.table, records.hint("rebalance", _BUCKET_COLUMN), _BUCKET_COLUMN
            )

    def rows(self) -> DataFrame:
        """Return the current records in the cleaned schema."""
        return self.namespace.read(self.table).drop(
            _RECORDED_ADDRESS_COLUMN, _BUCKET_COLUMN
        )

    def merge(self, changes_df: DataFrame) -> None:
        """Merge any batch of changes. The latest change per ``uniqueid`` replaces all its records.

        Buckets are replaced one at a time and changes are marked as applied only afterwards, so an
        interrupted merge can be completed by rerunning it.
        """
        namespace = self.namespace
        changes_df = normalize_nulls(changes_df, columns=["uniqueid"])
        has_id = F.col("uniqueid").isNotNull()
        namespace.append_missing(
            self.quarantine, changes_df.filter(~has_id), "change_id"
        )

        applied_df = namespace.read(self.applied)
        candidates_df = changes_df.filter(has_id).unionByName(
            applied_df, allowMissingColumns=True
        )
        latest_df = latest_per_key(
            candidates_df, ["uniqueid"], ["changed_at", "change_id"]
        )
        unapplied_df = latest_df.join(
            applied_df.select("change_id"), "change_id", "left_anti"
        )
        with temporary_results(namespace.spark):
            pending_df = materialize(unapplied_df)
            if not pending_df.isEmpty():
                self._apply(pending_df)
                namespace.append(self.applied, pending_df.select(applied_df.columns))

    def _apply(self, pending_df: DataFrame) -> None:
        """Rewrite the affected buckets. The full-table scan for matching records reads only IDs."""
        target_df = self.namespace.read(self.table)
        ids_df = pending_df.select("uniqueid")
        upserts_df = self._bucketed(
            _parse(pending_df.filter(F.col("change_kind") != "delete"))
        )
        matched_df = lookup_join(
            target_df.select("uniqueid", _BUCKET_COLUMN),
            ids_df,
            ["uniqueid"],
            "left_semi",
        )
        affected_buckets_df = (
            matched_df.select(_BUCKET_COLUMN)
            .union(upserts_df.select(_BUCKET_COLUMN))
            .distinct()
        )
        buckets = [row[_BUCKET_COLUMN] for row in affected_buckets_df.collect()]

        retained_df = lookup_join(
            target_df.filter(F.col(_BUCKET_COLUMN).isin(buckets)),
            ids_df,
            ["uniqueid"],
            "left_anti",
        )
        missing_df = missing_rows_with_fill_values(
            retained_df.unionByName(upserts_df), "parcelid", _RECORDED_ADDRESS_COLUMN
        )
        refilled_df = cleaning.split_property_address(
            missing_df.withColumn("propertyaddress", missing_df.donated)
        )
        updated_df = refilled_df.select(upserts_df.columns).union(
            upserts_df.dropna(subset=_RECORDED_ADDRESS_COLUMN)
        )
        merged_df = retained_df.dropna(subset=_RECORDED_ADDRESS_COLUMN).unionByName(
            updated_df.hint("rebalance", _BUCKET_COLUMN)
        )
        self.namespace.save_partitions(
            self.table, merged_df, _BUCKET_COLUMN, covering=buckets
        )

    def _bucketed(self, records: DataFrame) -> DataFrame:
        """Convert parsed records to the table schema, bucketed by parcel or, if it is null, ID."""
        num_buckets = int(
            self.namespace.fixed_setting(self.applied, "buckets", self.buckets)
        )
        bucket = F.pmod(
            F.xxhash64(F.coalesce("parcelid", "uniqueid")), F.lit(num_buckets)
        )
        columns = [
            *schemas.CLEANED_COLUMNS,
            _RECORDED_ADDRESS_COLUMN,
            bucket.alias(_BUCKET_COLUMN),
        ]
        return cleaning.split_and_recode(records).select(columns)


def _parse(staging_df: DataFrame) -> DataFrame:
    records = cleaning.parse_records(staging_df.select(*schemas.STAGING_COLUMNS))
    return records.withColumn(_RECORDED_ADDRESS_COLUMN, F.col("propertyaddress"))
