"""Entry points that run the housing jobs with default arguments on the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.housing import (
    addresses,
    cleaning,
    entities,
    market,
    quality,
    sketches,
    tables,
)
from tallyhouse.housing.changes import CleanedSalesTable
from tallyhouse.operators import profiling
from tallyhouse.operators.cleaning import normalize_nulls
from tallyhouse.sources.datasets import read_table
from tallyhouse.sources.tables import Namespace


def real_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging records with empty strings and null tokens replaced by nulls."""
    return normalize_nulls(_read_staging(spark, data_dir))


def date_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed sale date of each record."""
    return quality.audit_date_conversions(_read_staging(spark, data_dir))


def missing_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records with no property address, flagging those that cannot be filled."""
    return quality.find_missing_addresses(_read_staging(spark, data_dir))


def fill_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the candidate source records for each missing address."""
    return quality.find_fill_candidates(_read_staging(spark, data_dir))


def filled_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing property addresses and flag the records that were filled."""
    records = _read_normalized_columns(
        spark, data_dir, "uniqueid", "parcelid", "propertyaddress"
    )
    return cleaning.fill_addresses(records, flag="filled")


def property_address_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the property address into street and city after filling missing values."""
    records = _read_normalized_columns(
        spark, data_dir, "uniqueid", "parcelid", "propertyaddress"
    )
    return cleaning.split_property_address(cleaning.fill_addresses(records)).drop(
        "parcelid"
    )


def owner_address_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the owner address into street, city and state."""
    return cleaning.split_owner_address(
        _read_normalized_columns(spark, data_dir, "uniqueid", "owneraddress")
    )


def recoded_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sold-as-vacant flag before and after recoding."""
    records = _read_normalized_columns(spark, data_dir, "uniqueid", "soldasvacant")
    return cleaning.recode_vacancy(records, into="soldasvacant_new")


def remaining_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct sold-as-vacant values after recoding."""
    return quality.get_distinct_vacancy_flags(_read_staging(spark, data_dir))


def find_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate records, excluding the first record of each sale."""
    return cleaning.find_duplicates(_read_staging(spark, data_dir))


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a deduplicated table that keeps the first record of each sale."""
    return tables.drop_duplicates(
        Namespace.fresh(spark), _read_staging(spark, data_dir)
    )


def cleaned_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the cleaned table without writing it."""
    return cleaning.clean(_read_staging(spark, data_dir))


def clean_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a copy of the staging table, then overwrite the copy with its cleaned records."""
    namespace = Namespace.fresh(spark)
    namespace.save("housing_staging", _read_staging(spark, data_dir))
    return tables.clean_in_place(namespace, "housing_staging")


def final_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the final table: cleaned, deduplicated and with numeric columns cast."""
    return tables.build_final_table(
        Namespace.fresh(spark), _read_staging(spark, data_dir)
    )


def typing_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staging values that fail to cast in each numeric column."""
    return tables.count_cast_failures(real_nulls(spark, data_dir))


def merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a cleaned table, merge the change feed into it and return the result."""
    sales = CleanedSalesTable(Namespace.fresh(spark))
    sales.create(_read_staging(spark, data_dir))
    sales.merge(read_table(spark, data_dir, "housing_changes"))
    return sales.rows()


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact profile of every staging column."""
    return profiling.column_profile(_read_staging(spark, data_dir))


def step_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that each cleaning step would change."""
    return quality.audit_cleaning_steps(_read_staging(spark, data_dir))


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid staging records and return their rule violations."""
    return quality.validate(Namespace.fresh(spark), _read_staging(spark, data_dir))


def address_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parcels with conflicting fill values for a missing address."""
    return quality.find_address_conflicts(_read_staging(spark, data_dir))


def standard_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse property and owner addresses into standardized components."""
    return addresses.standardize_addresses(_read_staging(spark, data_dir))


def sales_by_parcel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each parcel's sales into a single string."""
    return market.list_sales_by_parcel(_read_staging(spark, data_dir))


def sales_by_parcel_in_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each parcel's sales, splitting large groups into numbered parts."""
    return market.list_sales_by_parcel(_read_staging(spark, data_dir), in_parts=True)


def city_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sale count, total price and median price per city and year."""
    return market.aggregate_city_prices(_read_staging(spark, data_dir))


def repeat_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resale with its holding period and price change."""
    return market.find_repeat_sales(_read_staging(spark, data_dir))


def deed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the price of each multi-parcel deed across its parcels."""
    return market.allocate_deed_prices(_read_staging(spark, data_dir))


def owner_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate holdings per owner, based on each parcel's latest sale."""
    return market.aggregate_owner_holdings(_read_staging(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices far from the median for their land use and year."""
    return market.find_price_outliers(_read_staging(spark, data_dir))


def parcel_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group parcels that are connected by shared deeds."""
    return entities.find_parcel_groups(_read_staging(spark, data_dir))


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate records using match rules that are looser than the sale key."""
    return entities.find_duplicate_clusters(_read_staging(spark, data_dir))


def owner_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve name and address variants to one identity per owner."""
    return entities.find_owner_clusters(_read_staging(spark, data_dir))


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every staging column."""
    return profiling.column_cardinality(real_nulls(spark, data_dir))


def frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values with a frequency of at least 1% in each staging column."""
    return profiling.frequent_values(real_nulls(spark, data_dir))


def parcels_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save yearly sketches and use them to estimate yearly and cumulative distinct parcels sold."""
    yearly_sketches = sketches.yearly_parcel_sketches(_read_staging(spark, data_dir))
    return sketches.estimate_parcels_sold(
        Namespace.fresh(spark).save("parcel_sketches", yearly_sketches)
    )


def price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price percentiles per land use."""
    return sketches.estimate_price_quantiles(_read_staging(spark, data_dir))


def _read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "housing_staging")


def _read_normalized_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return normalize_nulls(_read_staging(spark, data_dir).select(*columns))
