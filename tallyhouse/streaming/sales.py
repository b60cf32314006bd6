"""Streaming jobs that clean and deduplicate sale records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.housing import cleaning
from tallyhouse.operators.cleaning import find_fill_values
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.folders import materialize
from tallyhouse.streaming.sink import Sink

# The cleaned table is partitioned by ``shelf``: "batch_<id>" holds one batch's immutable records,
# and "open_<n>" holds one hash bucket of the records that arrived without an address.
_PARTITION_COLUMN = "shelf"
_OPEN_PARTITION_PREFIX = "open_"
_ARRIVAL_BATCH_COLUMN = "arrival_batch"


def keep_cleaned_sales(staging: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain the cleaned records, backfilling earlier ones when their parcel's address arrives.

    Only records that arrived without an address can change. They are bucketed by parcel into open
    partitions, which are read and rewritten only when a batch affects them; all other records are
    written once. The streaming state holds each parcel's minimum address and whether any of its
    records arrived without one.
    """
    namespace = sink.namespace
    records = cleaning.split_and_recode(cleaning.parse_records(staging))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize(batch_df)
        address_updates = updates.dropna(subset="donated").select("parcelid", "donated")
        partitioned = _assign_partitions(updates, batch_id, buckets)
        new_df = partitioned.filter(F.isnull("donated")).drop("donated")
        is_open = F.col(_PARTITION_COLUMN).startswith(_OPEN_PARTITION_PREFIX)
        # Address updates also have a null ``propertyaddress``, so map to their parcel's open partition.
        affected_partitions = _collect_partitions(partitioned.filter(is_open))
        # Exclude this batch's records, which an interrupted attempt may already have written.
        existing_df = sink.rows().filter(
            F.col(_PARTITION_COLUMN).isin(affected_partitions)
            & (F.col(_ARRIVAL_BATCH_COLUMN) < batch_id)
        )
        backfilled = _rebuild_open_partitions(
            existing_df.unionByName(new_df.filter(is_open)), address_updates, batch_id
        )
        output_df = new_df.filter(~is_open).unionByName(
            backfilled.hint("rebalance", _PARTITION_COLUMN)
        )
        namespace.save_partitions(sink.table, output_df, _PARTITION_COLUMN)

    namespace.create(
        sink.table, _assign_partitions(records, 0, 1).schema, _PARTITION_COLUMN
    )
    buckets = sink.fixed_buckets()
    fill_values = find_fill_values(records, "parcelid", "propertyaddress")
    return sink.start(
        records.unionByName(fill_values, allowMissingColumns=True),
        "update",
        write_batch,
    )


def keep_unique_sales(staging: DataFrame, sink: Sink) -> StreamingQuery:
    """Append each sale to the table once, no matter how late its duplicates arrive.

    ``dropDuplicates`` would send all duplicates of a sale to one task. Instead the streaming state
    counts the records per sale, which allows partial aggregation before the shuffle. A sale is new
    if its count in the current batch equals its cumulative count.
    """
    records = cleaning.split_property_address(cleaning.parse_records(staging))
    sales = records.select(*cleaning.SALE_KEY, "uniqueid")
    total_counts = sales.groupBy(*cleaning.SALE_KEY).agg(F.count("*").alias("ever"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_new = F.count_if(F.isnull("ever")) == F.max("ever")
        min_id = F.min("uniqueid").alias("uniqueid")
        deduplicated = batch_df.groupBy(*cleaning.SALE_KEY).agg(
            min_id, is_new.alias("is_new")
        )
        sink.namespace.save_batch(
            sink.table, deduplicated.filter("is_new").drop("is_new"), batch_id
        )

    sink.namespace.create_batched(sink.table, sales.schema)
    return sink.start(
        sales.unionByName(total_counts, allowMissingColumns=True), "update", write_batch
    )


def _assign_partitions(records: DataFrame, batch_id: int, buckets: int) -> DataFrame:
    bucket = F.pmod(F.xxhash64("parcelid"), F.lit(buckets)).cast("string")
    can_backfill = F.isnull("propertyaddress") & F.isnotnull("parcelid")
    partition = F.when(
        can_backfill, F.concat(F.lit(_OPEN_PARTITION_PREFIX), bucket)
    ).otherwise(f"batch_{batch_id}")
    return records.withColumns(
        {
            _ARRIVAL_BATCH_COLUMN: F.lit(batch_id).cast("bigint"),
            _PARTITION_COLUMN: partition,
        }
    )


def _collect_partitions(open_records: DataFrame) -> list[str]:
    return [
        row[_PARTITION_COLUMN]
        for row in open_records.select(_PARTITION_COLUMN).distinct().collect()
    ]


def _rebuild_open_partitions(
    open_records: DataFrame, address_updates: DataFrame, batch_id: int
) -> DataFrame:
    """Return the full new contents of open partitions with a new record or an updated address."""
    joined = lookup_join(open_records, address_updates, ["parcelid"])
    address = F.coalesce("donated", "propertyaddress")
    is_changed = (F.col(_ARRIVAL_BATCH_COLUMN) == batch_id) | ~address.eqNullSafe(
        F.col("propertyaddress")
    )
    changed_partitions = _collect_partitions(joined.filter(is_changed))
    backfilled = joined.filter(
        F.col(_PARTITION_COLUMN).isin(changed_partitions)
    ).withColumn("propertyaddress", address)
    return cleaning.split_property_address(backfilled.drop("donated"))
