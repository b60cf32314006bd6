"""Streaming tables derived from the daily panels, updated as reports and revisions arrive.

Daily records are partitioned by month and location hash bucket, with the partition ID stored in the
``cell`` column. Each micro-batch reads and overwrites only the partitions that it affects.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse import schemas
from tallyhouse.functions.dates import to_month_partition, truncate_to_week
from tallyhouse.functions.numbers import percent, sum_or_zero
from tallyhouse.operators.ordered import with_group_windows, running_sum
from tallyhouse.operators.skew import find_hot_keys, lookup_join, shuffle_partitions
from tallyhouse.panel.coverage import full_coverage, peak_coverage
from tallyhouse.panel.days import (
    REPORT_KEY,
    has_many_duplicates,
    drop_null_keys,
    report_counts,
    filter_non_null_continent,
)
from tallyhouse.panel.revisions import RevisedPanel
from tallyhouse.sources.folders import materialize
from tallyhouse.streaming.sink import Sink

_PARTITION_COLUMN = "cell"

# ``figures`` is the number of non-null values summed into ``doses``.
_ROLLING_DOSES_SCHEMA = schemas.build_schema(
    location=schemas.TEXT,
    date=schemas.TIMESTAMP,
    doses=schemas.LONG,
    figures=schemas.LONG,
    rolling_doses=schemas.LONG,
    cell=schemas.LONG,
)


def keep_weekly_totals(deaths: DataFrame, sink: Sink) -> StreamingQuery:
    """Start a query that maintains report, case and death totals by continent and week."""
    total_cases = F.sum("new_cases")
    total_deaths = F.sum("new_deaths")
    totals_df = (
        filter_non_null_continent(deaths)
        .filter(F.col("date").isNotNull())
        .groupBy("continent", truncate_to_week(F.col("date")).alias("week_start"))
        .agg(
            F.count("*").alias("reports"),
            total_cases.alias("total_cases"),
            total_deaths.alias("total_deaths"),
            percent(total_deaths, total_cases).alias("death_percentage"),
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink.namespace.save(sink.table, batch_df)

    sink.namespace.create(sink.table, totals_df.schema)
    return sink.start(totals_df, "complete", write_batch)


def keep_full_coverage(
    deaths: DataFrame, vaccinations: DataFrame, sink: Sink
) -> StreamingQuery:
    """Start a query that maintains each country's peak fully vaccinated count from both streams.

    A stream-stream join would keep every row in state and fan out on duplicate keys. Instead, each
    micro-batch is merged into a staging table of deduplicated daily records. Coverage is recomputed
    for the affected partitions and, since a peak can only increase, merged into the stored peaks.
    """
    namespace = sink.namespace
    staging_table = f"{sink.table}_days"
    reports_df = filter_non_null_continent(deaths).select(
        *REPORT_KEY, "continent", "population"
    )
    vaccinated_df = vaccinations.select(*REPORT_KEY, "people_fully_vaccinated")
    # After the union, a null continent identifies rows from the vaccination panel.
    combined_df = drop_null_keys(
        reports_df.unionByName(vaccinated_df, allowMissingColumns=True)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        def aggregate_daily_max(days: DataFrame) -> DataFrame:
            max_vaccinated = F.max("people_fully_vaccinated").alias(
                "people_fully_vaccinated"
            )
            return (
                days.groupBy(reports_df.columns)
                .agg(max_vaccinated)
                .withColumn(_PARTITION_COLUMN, _partition_id(buckets))
            )

        incoming_df = batch_df.withColumn(_PARTITION_COLUMN, _partition_id(buckets))
        # Use grouping sets to count rows per partition and per location in a single scan.
        counts_df = report_counts(
            incoming_df.groupingSets(
                [[_PARTITION_COLUMN], ["location"]], _PARTITION_COLUMN, "location"
            )
        )
        partition_counts_df = counts_df.dropna(subset=_PARTITION_COLUMN)
        location_counts_df = counts_df.dropna(subset="location")
        if has_many_duplicates(location_counts_df):
            incoming_df = materialize(aggregate_daily_max(incoming_df))
        else:
            hot_keys = find_hot_keys(location_counts_df, ["location"], F.col("rows"))
            incoming_df = hot_keys.collapse(incoming_df, aggregate_daily_max)

        partition_filter = F.col(_PARTITION_COLUMN).isin(
            _collect_partition_ids(partition_counts_df)
        )
        merged_df = (
            namespace.read(staging_table).filter(partition_filter).union(incoming_df)
        )
        namespace.save_partitions(
            staging_table, _distinct_days(merged_df), _PARTITION_COLUMN
        )

        affected_df = namespace.read(staging_table).filter(partition_filter)
        coverage_df = full_coverage(
            affected_df, affected_df.filter(F.col("continent").isNull())
        )
        namespace.save(sink.table, peak_coverage(sink.rows().union(coverage_df)))

    namespace.create(sink.table, schemas.COVERAGE)
    buckets = sink.fixed_buckets()
    namespace.create(
        staging_table,
        combined_df.withColumn(_PARTITION_COLUMN, _partition_id(buckets)).schema,
        _PARTITION_COLUMN,
    )
    return sink.start(combined_df, "append", write_batch)


def keep_rolling_doses(vaccinations: DataFrame, sink: Sink) -> StreamingQuery:
    """Start a query that maintains each location's daily doses and their running total.

    Streaming state holds the daily sums, plus each location's grand total keyed by a null date.
    A late report causes its location to be recomputed from that month onward. The opening balance
    is the grand total minus the recomputed days, so earlier months are never read.
    """
    namespace = sink.namespace
    dose_totals_df = (
        drop_null_keys(filter_non_null_continent(vaccinations))
        .withColumn("date", F.explode(F.array("date", F.lit(None))))
        .groupBy(REPORT_KEY)
        .agg(
            F.sum("new_vaccinations").alias("doses"),
            F.count("new_vaccinations").alias("figures"),
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(batch_df)
        if partition_ids := _collect_partition_ids(
            drop_null_keys(updates_df).withColumn(
                _PARTITION_COLUMN, _partition_id(buckets)
            )
        ):
            existing_df = sink.rows().filter(
                _is_in_or_after_partitions(partition_ids, buckets)
            )
            recomputed_df = _recompute_running_totals(
                existing_df.drop(_PARTITION_COLUMN), updates_df
            ).withColumn(_PARTITION_COLUMN, _partition_id(buckets))
            namespace.save_partitions(
                sink.table,
                recomputed_df.hint("rebalance", _PARTITION_COLUMN),
                _PARTITION_COLUMN,
            )

    namespace.create(sink.table, _ROLLING_DOSES_SCHEMA, _PARTITION_COLUMN)
    buckets = sink.fixed_buckets()
    return sink.start(dose_totals_df, "update", write_batch)


def keep_latest_revisions(revisions: DataFrame, sink: Sink) -> StreamingQuery:
    """Start a query that merges revisions into a panel table, creating an empty one if missing."""
    panel = RevisedPanel(sink.namespace, sink.table)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        panel.merge(materialize(batch_df))

    panel.create()
    return sink.start(revisions, "append", write_batch)


def _partition_id(buckets: int) -> Column:
    month = to_month_partition(F.col("date")).cast("long")
    return month * buckets + F.pmod(F.xxhash64("location"), F.lit(buckets))


def _collect_partition_ids(days: DataFrame) -> list[int]:
    """Collect distinct partition IDs to the driver; there is at most one per month and bucket."""
    return [
        row[_PARTITION_COLUMN]
        for row in days.select(_PARTITION_COLUMN).distinct().collect()
    ]


def _distinct_days(days: DataFrame) -> DataFrame:
    """Deduplicate daily records, keeping each day's highest fully vaccinated count.

    The output is sorted by partition ID, location and date. A single shuffle and sort both removes
    duplicates and clusters rows for the partitioned write. Range partitioning splits a large table
    partition across tasks, and sorted rows compress well in later shuffles.
    """
    sort_columns = [_PARTITION_COLUMN, *REPORT_KEY]
    dedup_window = Window.partitionBy(*sort_columns, "continent", "population")
    row_number = F.row_number().over(
        dedup_window.orderBy(F.desc("people_fully_vaccinated"))
    )
    repartitioned_df = days.repartitionByRange(
        shuffle_partitions(days.sparkSession), *sort_columns
    )
    return (
        repartitioned_df.withColumn("place", row_number)
        .filter(F.col("place") == 1)
        .drop("place")
    )


def _is_in_or_after_partitions(partition_ids: list[int], buckets: int) -> Column:
    """Build a predicate matching the given partitions and later months in the same buckets."""
    min_id_by_bucket = {
        partition_id % buckets: partition_id
        for partition_id in sorted(partition_ids, reverse=True)
    }
    map_arrays = (
        F.lit(list(elements)).cast("array<long>")
        for elements in (min_id_by_bucket, min_id_by_bucket.values())
    )
    min_partition_id = F.try_element_at(
        F.map_from_arrays(*map_arrays), F.pmod(_PARTITION_COLUMN, F.lit(buckets))
    )
    return F.col(_PARTITION_COLUMN) >= min_partition_id


def _recompute_running_totals(
    existing_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    """Upsert updated daily records and recompute running totals for the affected locations."""
    grand_totals_df = updates_df.filter(F.col("date").isNull())
    locations_df = grand_totals_df.select("location")
    measure_columns = ("doses", "figures")
    affected_df = lookup_join(
        existing_df, locations_df, ["location"], "left_semi"
    ).select(updates_df.columns)
    daily_df = materialize(
        affected_df.join(updates_df, REPORT_KEY, "left_anti").union(
            drop_null_keys(updates_df)
        )
    )
    opening_balances_df = (
        grand_totals_df.union(
            daily_df.withColumns({name: -F.col(name) for name in measure_columns})
        )
        .groupBy("location")
        .agg(F.when(F.sum("figures") > 0, sum_or_zero("doses")).alias("doses"))
    )
    # The opening balance has a null date, so it sorts first within its location.
    series_df = daily_df.unionByName(opening_balances_df, allowMissingColumns=True)
    window_columns = {"rolling_doses": running_sum(F.col("doses"))}
    recomputed_df = drop_null_keys(
        with_group_windows(series_df, ["location"], ["date"], window_columns)
    )
    return recomputed_df.unionByName(
        lookup_join(existing_df, locations_df, ["location"], "left_anti")
    )
