"""Approximate aggregations that use fixed-size sketches to avoid a full shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.housing.cleaning import parse_records, parse_records_with_price
from tallyhouse.operators.profiling import SKETCH_BITS, merge_salt

# A KLL sketch of this size has a normalized rank error of about 0.1%.
_QUANTILE_SKETCH_SIZE = 4_000


def yearly_parcel_sketches(staging: DataFrame) -> DataFrame:
    """Compute the record count and a storable HyperLogLog sketch of parcels sold per year."""
    partial_sketches = (
        parse_records(staging.select("parcelid", "saledate"))
        .dropna()
        .withColumn("lane", merge_salt())
        .groupBy(F.year("saledate").alias("sale_year"), "lane")
        .agg(
            F.count("*").alias("record_count"),
            F.hll_sketch_agg("parcelid", SKETCH_BITS).alias("parcels"),
        )
    )
    return _merge_sketches_by_year(partial_sketches)


def estimate_parcels_sold(sketches: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative distinct parcels sold using only the sketches.

    The input may combine several batches. They are merged first, so the unpartitioned window
    processes only one row per year.
    """
    cumulative_sketch = F.hll_union_agg("parcels").over(Window.orderBy("sale_year"))
    return _merge_sketches_by_year(sketches).select(
        "sale_year",
        "record_count",
        F.hll_sketch_estimate("parcels").alias("parcels_estimate"),
        F.hll_sketch_estimate(cumulative_sketch).alias("parcels_to_date_estimate"),
    )


def estimate_price_quantiles(
    staging: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Count the records with a price and estimate price percentiles per land use."""
    sketches = (
        parse_records_with_price(staging)
        .filter(F.col("price").isNotNull())
        .select("landuse", "price", merge_salt().alias("lane"))
        .groupBy("landuse", "lane")
        .agg(F.kll_sketch_agg_bigint("price", _QUANTILE_SKETCH_SIZE).alias("prices"))
        .groupBy("landuse")
        .agg(F.kll_merge_agg_bigint("prices", _QUANTILE_SKETCH_SIZE).alias("prices"))
    )
    estimates = {
        f"p{percentile}": F.kll_sketch_get_quantile_bigint(
            "prices", F.lit(percentile / 100)
        )
        for percentile in percentiles
    }
    with_counts = sketches.withColumn("sale_count", F.kll_sketch_get_n_bigint("prices"))
    return with_counts.withColumns(estimates).drop("prices")


def _merge_sketches_by_year(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("sale_year").agg(
        F.sum("record_count").alias("record_count"),
        F.hll_union_agg("parcels").alias("parcels"),
    )
