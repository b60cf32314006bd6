"""Housing market analytics: prices, repeat sales and owner holdings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import to_decimal, percent, sum_or_zero, whole_number
from tallyhouse.functions.text import canonical, extract_field
from tallyhouse.housing.cleaning import (
    fill_addresses,
    parse_records,
    parse_records_with_price,
)
from tallyhouse.operators.cleaning import normalize_nulls, nulls_last
from tallyhouse.operators.ordered import group_concat, medians
from tallyhouse.operators.skew import lookup_join, materialize_if_large


def aggregate_city_prices(staging: DataFrame) -> DataFrame:
    """Compute the count, total price and exact median price of distinct sales per city and year."""
    address = F.col("propertyaddress")
    city = F.when(
        address.contains(","),
        F.nullif(F.upper(F.trim(extract_field(address, -1))), F.lit("")),
    )
    sales = (
        fill_addresses(parse_records_with_price(staging))
        .filter(F.col("saledate").isNotNull() & (F.col("price") > 0))
        .select("parcelid", "legalreference", city.alias("city"), "saledate", "price")
        .distinct()
        .withColumn("sale_year", F.year("saledate"))
    )
    renames = {"count": "sale_count", "total": "total_price", "median": "median_price"}
    return medians(sales, ["city", "sale_year"], "price").withColumnsRenamed(renames)


def find_price_outliers(staging: DataFrame, factor: float = 5) -> DataFrame:
    """Find prices more than ``factor`` times above or below the median for their land use and year.

    These are mostly nominal amounts and data entry errors such as an extra zero.
    """
    price, median = F.col("price"), F.col("median")
    # Use a struct as the join key so that rows with a null land use still match.
    group_key = F.struct("landuse", F.year("saledate").alias("sale_year"))
    sales = (
        parse_records_with_price(staging)
        .filter(F.col("saledate").isNotNull() & price.isNotNull())
        .select("uniqueid", group_key.alias("group"), price)
    )
    group_medians = materialize_if_large(
        medians(sales, ["group"], "price").select("group", median)
    )
    direction = F.when(price > factor * median, "high").when(
        factor * price < median, "low"
    )
    return (
        lookup_join(sales, group_medians, ["group"], "inner")
        .withColumn("direction", direction)
        .filter(F.col("direction").isNotNull())
        .select("uniqueid", "group.*", price, median.alias("median_price"), "direction")
    )


def find_repeat_sales(staging: DataFrame, min_price: int = 1) -> DataFrame:
    """Pair each sale with the parcel's previous sale, adding the holding period and price change.

    Records are deduplicated by parcel and date, keeping the highest price. This limits each window
    partition to one row per day, even for hot keys such as timeshares.
    """
    parcel_window = Window.partitionBy("parcelid").orderBy("saledate")
    price = F.col("price")
    previous_price = F.col("previous_price")
    return (
        parse_records_with_price(staging)
        .filter(
            F.col("parcelid").isNotNull()
            & F.col("saledate").isNotNull()
            & (price >= min_price)
        )
        .groupBy("parcelid", "saledate")
        .agg(F.max(price).alias("price"))
        .withColumns(
            {
                "previous_date": F.lag("saledate").over(parcel_window),
                "previous_price": F.lag(price).over(parcel_window),
            }
        )
        .filter(previous_price.isNotNull())
        .withColumns(
            {
                "days_held": F.datediff("saledate", "previous_date"),
                "change_percentage": percent(price - previous_price, previous_price),
            }
        )
    )


def allocate_deed_prices(staging: DataFrame) -> DataFrame:
    """Allocate the price of each multi-parcel deed across its parcels.

    Every input record of such a deed carries the full price. The allocation is proportional to
    assessed value, or split evenly if any parcel on the deed lacks a positive assessed value.
    """
    weight = F.col("weight")
    parcels = materialize_if_large(
        parse_records_with_price(staging)
        .filter(F.col("legalreference").isNotNull() & F.col("parcelid").isNotNull())
        .groupBy("legalreference", "parcelid")
        .agg(
            F.max("price").alias("price"),
            F.max(whole_number(F.col("totalvalue"))).alias("weight"),
        )
    )
    deeds = parcels.groupBy("legalreference").agg(
        F.count("*").alias("parcel_count"),
        F.max("price").alias("deed_price"),
        F.when(F.count_if(weight > 0) == F.count("*"), F.sum(to_decimal(weight))).alias(
            "total_weight"
        ),
    )
    price = F.col("deed_price").cast("double")
    allocated_price = F.coalesce(
        price * weight / F.col("total_weight"), price / F.col("parcel_count")
    )
    joined = lookup_join(
        parcels, deeds.filter(F.col("parcel_count") > 1), ["legalreference"], "inner"
    )
    return joined.select(
        "legalreference",
        "parcelid",
        "parcel_count",
        "deed_price",
        allocated_price.alias("allocated_price"),
    )


def aggregate_owner_holdings(staging: DataFrame) -> DataFrame:
    """Count parcels and sum their assessed value per owner, based on each parcel's latest sale."""
    tiebreakers = [
        nulls_last(name).alias(name) for name in ("uniqueid", "ownername", "totalvalue")
    ]
    latest_first = F.struct(-F.unix_date("saledate"), *tiebreakers, "saledate")
    return (
        parse_records(staging)
        .filter(F.col("parcelid").isNotNull() & F.col("saledate").isNotNull())
        .groupBy("parcelid")
        .agg(F.min(latest_first).alias("sale"))
        .groupBy(canonical(F.col("sale.ownername.value")).alias("owner"))
        .agg(
            F.count("*").alias("parcel_count"),
            sum_or_zero(whole_number(F.col("sale.totalvalue.value"))).alias(
                "assessed_value"
            ),
            F.max("sale.saledate").alias("last_purchase"),
        )
    )


def list_sales_by_parcel(staging: DataFrame, in_parts: bool = False) -> DataFrame:
    """Concatenate each parcel's sales as ``uniqueid=saleprice`` entries, in lexicographic order.

    With ``in_parts``, parcels with many sales are split across rows to avoid oversized values.
    """
    records = normalize_nulls(staging.select("parcelid", "uniqueid", "saleprice"))
    entry = F.concat("uniqueid", F.lit("="), "saleprice")
    concatenated = group_concat(
        records, ["parcelid"], entry, ["uniqueid", "saleprice"], ", ", in_parts
    )
    return concatenated.withColumnRenamed("text", "sales")
