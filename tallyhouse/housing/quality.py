"""Data quality checks that report what cleaning would change, impute or fail to parse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import spelled_date
from tallyhouse.functions.numbers import money, sum_or_zero
from tallyhouse.functions.text import isin_ignore_case, null_if_one_of
from tallyhouse.housing import cleaning
from tallyhouse.operators.cleaning import (
    NULL_TOKENS,
    missing_rows_with_fill_values,
    normalize_nulls,
    standardize_dates,
    text_columns,
)
from tallyhouse.operators.skew import (
    join_many_to_many,
    lookup_join,
    materialize_if_large,
)
from tallyhouse.sources.tables import Namespace, TargetTable

ACCEPTED_RECORDS = "accepted_records"
QUARANTINED_RECORDS = "quarantined_records"

MAX_VALUE_LENGTH = 255


def audit_date_conversions(staging: DataFrame, strict: bool = False) -> DataFrame:
    """Return the raw and parsed sale dates; ``unparsed`` flags values that fail to parse."""
    raw_dates = normalize_nulls(staging.select("uniqueid", "saledate")).select(
        "uniqueid", F.col("saledate").alias("saledate_text"), "saledate"
    )
    is_unparsed = F.col("saledate_text").isNotNull() & F.col("saledate").isNull()
    return standardize_dates(raw_dates, "saledate", strict).withColumn(
        "unparsed", is_unparsed
    )


def find_missing_addresses(
    staging: DataFrame, donors: DataFrame | None = None
) -> DataFrame:
    """Find records with no property address; ``still_missing`` flags those with no fill value."""
    missing_rows = missing_rows_with_fill_values(
        cleaning.parse_records(staging), "parcelid", "propertyaddress", donors
    )
    return missing_rows.withColumn("still_missing", F.col("donated").isNull()).drop(
        "donated"
    )


def find_fill_candidates(staging: DataFrame) -> DataFrame:
    """Pair each record that lacks an address with every other record of the same parcel.

    Intended for inspection: the output per parcel grows as rows with a missing address times total
    rows. The fill itself picks one value per parcel and avoids this many-to-many join.
    """
    records = normalize_nulls(staging.select("uniqueid", "parcelid", "propertyaddress"))
    records_with_id = records.filter(F.col("uniqueid").isNotNull())
    missing_rows = records_with_id.filter(F.col("propertyaddress").isNull())
    candidates = records_with_id.toDF(
        "donor_uniqueid", "parcelid", "donor_propertyaddress"
    )
    return (
        join_many_to_many(missing_rows, candidates, ["parcelid"])
        .filter(F.col("uniqueid") != F.col("donor_uniqueid"))
        .select(
            *records.columns,
            "donor_uniqueid",
            F.col("parcelid").alias("donor_parcelid"),
            "donor_propertyaddress",
            F.col("donor_propertyaddress").alias("filler"),
        )
    )


def find_address_conflicts(staging: DataFrame) -> DataFrame:
    """Report the chosen and most frequent address for parcels with conflicting fill values."""
    address = F.col("propertyaddress")
    row_count = F.col("count")
    most_frequent = F.min(
        F.when(address.isNotNull(), F.struct(-row_count, address, row_count))
    )
    return (
        normalize_nulls(staging.select("parcelid", "propertyaddress"))
        .filter(F.col("parcelid").isNotNull())
        .groupBy("parcelid", address)
        .count()
        .groupBy("parcelid")
        .agg(
            F.sum(F.when(address.isNull(), row_count)).alias("missing_rows"),
            F.count(address).alias("address_count"),
            F.min(address).alias("chosen_address"),
            most_frequent["propertyaddress"].alias("commonest_address"),
            most_frequent["count"].alias("commonest_rows"),
        )
        .filter((F.col("missing_rows") > 0) & (F.col("address_count") > 1))
    )


def get_distinct_vacancy_flags(staging: DataFrame) -> DataFrame:
    """Return the distinct sold-as-vacant values after recoding, including null."""
    return cleaning.recode_vacancy(
        normalize_nulls(staging.select("soldasvacant"))
    ).distinct()


def audit_cleaning_steps(staging: DataFrame) -> DataFrame:
    """Dry-run the cleaning steps and return one row counting the records each would change."""
    has_null_token = F.greatest(
        *[isin_ignore_case(c, NULL_TOKENS) for c in text_columns(staging)]
    )
    flagged = staging.select(
        *["parcelid", "propertyaddress", "saledate", "saleprice", "legalreference"],
        has_null_token.alias("has_token"),
        _null_normalized_column("saledate").isNotNull().alias("has_date_text"),
        isin_ignore_case("soldasvacant", cleaning.VACANCY_FLAGS).alias(
            "has_short_flag"
        ),
    )
    filled = cleaning.fill_addresses(cleaning.parse_records(flagged), flag="filled")
    conditions = {
        "input_rows": F.lit(True),
        "nulled_rows": F.col("has_token"),
        "unparsed_dates": F.col("has_date_text") & F.col("saledate").isNull(),
        "filled_addresses": F.col("filled"),
        "missing_addresses": F.col("propertyaddress").isNull(),
        "recoded_flags": F.col("has_short_flag"),
    }
    counts = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    counts_by_sale = (
        cleaning.split_property_address(filled).groupBy(*cleaning.SALE_KEY).agg(*counts)
    )
    return counts_by_sale.agg(
        *[sum_or_zero(name).alias(name) for name in conditions],
        sum_or_zero(F.col("input_rows") - 1).alias("duplicate_rows"),
    )


def with_rule_violations(staging: DataFrame) -> DataFrame:
    """Add a ``rules`` column listing the validation rules that each staging record violates."""
    id_counts = (
        staging.filter(_null_normalized_column("uniqueid").isNotNull())
        .groupBy("uniqueid")
        .count()
    )
    duplicate_ids = id_counts.filter(F.col("count") > 1).select(
        "uniqueid", F.lit(True).alias("is_repeated")
    )
    date = _null_normalized_column("saledate")
    price = _null_normalized_column("saleprice")
    valid_flags = [*cleaning.VACANCY_FLAGS, *cleaning.VACANCY_FLAGS.values()]
    rules = {
        "missing_id": _null_normalized_column("uniqueid").isNull(),
        "repeated_id": F.col("is_repeated"),
        "missing_parcel": _null_normalized_column("parcelid").isNull(),
        "bad_date": date.isNotNull() & spelled_date(date).isNull(),
        "bad_price": price.isNotNull() & money(price).isNull(),
        "bad_flag": _null_normalized_column("soldasvacant").isNotNull()
        & ~isin_ignore_case("soldasvacant", valid_flags),
        "too_long": F.greatest(*map(F.length, text_columns(staging)))
        > MAX_VALUE_LENGTH,
    }
    violations = F.array_compact(
        F.array(*[F.when(is_violated, name) for name, is_violated in rules.items()])
    )
    flagged = lookup_join(staging, materialize_if_large(duplicate_ids), ["uniqueid"])
    return flagged.select(*staging.columns, violations.alias("rules"))


def validate(namespace: Namespace, staging: DataFrame) -> DataFrame:
    """Split the records into accepted and quarantine tables, and return one row per violation."""
    namespace.save_apart(
        with_rule_violations(staging),
        F.array_size("rules") == 0,
        matching=TargetTable(ACCEPTED_RECORDS, staging.columns),
        others=TargetTable(QUARANTINED_RECORDS, [*staging.columns, "rules"]),
    )
    quarantined = namespace.read(QUARANTINED_RECORDS).select(
        "uniqueid", "parcelid", "rules"
    )
    return (
        normalize_nulls(quarantined)
        .withColumn("rule_name", F.explode("rules"))
        .drop("rules")
    )


def _null_normalized_column(name: str) -> Column:
    return null_if_one_of(name, NULL_TOKENS)
