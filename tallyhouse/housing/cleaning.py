"""Cleaning rules for staged sale records, one function per step.

No step saves its output, so the same call can preview or apply a change. Apart from address filling
and duplicate detection, all steps are projections, which Spark fuses into the scan.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import money
from tallyhouse.functions.text import extract_field, recode_values
from tallyhouse.operators.cleaning import (
    fill_from_group,
    find_fill_values,
    normalize_nulls,
    reshape,
    standardize_dates,
)
from tallyhouse.operators.ordered import with_group_windows, row_number
from tallyhouse.operators.skew import hot_keys_from_loads, is_broadcastable, key_loads
from tallyhouse.schemas import STAGING_COLUMNS
from tallyhouse.sources.folders import materialize

# Maps abbreviated sold-as-vacant flags to their full values.
VACANCY_FLAGS = {"Y": "Yes", "N": "No"}

# Deduplication key: records that match on these columns describe the same sale.
SALE_KEY = ("parcelid", "property_address", "saledate", "saleprice", "legalreference")
# The subset of SALE_KEY that needs no parsing or filling.
_STAGED_KEY = ("parcelid", "saleprice", "legalreference")


def parse_records(staging_df: DataFrame, strict_dates: bool = False) -> DataFrame:
    """Normalize nulls in the staged records and parse ``saledate`` as a date."""
    return standardize_dates(normalize_nulls(staging_df), "saledate", strict_dates)


def parse_records_with_price(staging_df: DataFrame) -> DataFrame:
    """Run :func:`parse_records` and add the numeric sale price as ``price``."""
    return parse_records(staging_df).withColumn("price", money(F.col("saleprice")))


def build_address_lookup(staging_df: DataFrame) -> DataFrame:
    """Build the per-parcel lookup for filling addresses. Persist it to avoid recomputation."""
    records = normalize_nulls(staging_df.select("parcelid", "propertyaddress"))
    return find_fill_values(records, "parcelid", "propertyaddress")


def fill_addresses(
    records: DataFrame, flag: str | None = None, donors: DataFrame | None = None
) -> DataFrame:
    """Fill each missing address with the minimum address among the parcel's other sales."""
    return fill_from_group(records, "parcelid", "propertyaddress", flag, donors)


def split_property_address(records: DataFrame) -> DataFrame:
    """Add street and city columns from the first and last fields of the property address.

    Only the city is trimmed.
    """
    address = F.col("propertyaddress")
    return records.withColumns(
        {
            "property_address": extract_field(address, 1),
            "property_city": F.trim(extract_field(address, -1)),
        }
    )


def split_owner_address(records: DataFrame, trim: bool = False) -> DataFrame:
    """Add the owner's street, city and state from the first, second and last address fields.

    Without ``trim``, city and state keep the space that follows the comma.
    """
    positions = {"owner_address": 1, "owner_city": 2, "owner_state": -1}
    fields = {
        name: extract_field(F.col("owneraddress"), position)
        for name, position in positions.items()
    }
    return records.withColumns(
        {name: F.trim(col) if trim else col for name, col in fields.items()}
    )


def recode_vacancy(
    records: DataFrame,
    mapping: Mapping[str, str] = VACANCY_FLAGS,
    into: str = "soldasvacant",
) -> DataFrame:
    """Expand abbreviated sold-as-vacant flags, leaving other values unchanged."""
    return records.withColumn(into, recode_values("soldasvacant", mapping))


def split_and_recode(records: DataFrame) -> DataFrame:
    """Split both addresses and recode the vacancy flag. Run this after filling addresses."""
    return recode_vacancy(split_owner_address(split_property_address(records)))


def apply_cleaning_rules(
    staging_df: DataFrame, strict_dates: bool = False, donors: DataFrame | None = None
) -> DataFrame:
    """Apply all cleaning rules in order, returning staging columns plus five address components."""
    return split_and_recode(
        fill_addresses(parse_records(staging_df, strict_dates), donors=donors)
    )


def select_cleaned_columns(records: DataFrame) -> DataFrame:
    """Drop the unsplit addresses and the tax district, and reorder the address components."""
    return reshape(
        records,
        drop=["propertyaddress", "owneraddress", "taxdistrict"],
        move_after={
            "parcelid": ["property_address", "property_city"],
            "ownername": ["owner_address", "owner_city", "owner_state"],
        },
    )


def clean(
    staging_df: DataFrame,
    dedupe: bool = False,
    strict_dates: bool = False,
    donors: DataFrame | None = None,
) -> DataFrame:
    """Return the cleaned 21-column table. With ``dedupe``, keep only the first record per sale."""
    records = apply_cleaning_rules(staging_df, strict_dates, donors)
    if dedupe:
        records = (
            _with_row_number(records, staging_df)
            .filter(F.col("row_num") == 1)
            .drop("row_num")
        )
    return select_cleaned_columns(records)


def rank_duplicates(
    staging_df: DataFrame, donors: DataFrame | None = None
) -> DataFrame:
    """Run :func:`apply_cleaning_rules` and number the records within each sale as ``row_num``.

    Records are ordered by ``uniqueid`` as a string (so 10 precedes 9), then by their other columns.
    """
    return _with_row_number(apply_cleaning_rules(staging_df, donors=donors), staging_df)


def find_duplicates(
    staging_df: DataFrame, donors: DataFrame | None = None
) -> DataFrame:
    """Return duplicate records, excluding the first record of each sale."""
    return rank_duplicates(staging_df, donors).filter(F.col("row_num") > 1)


def _with_row_number(records: DataFrame, staging_df: DataFrame) -> DataFrame:
    """Add ``row_num``, counting key hashes first so that only duplicate keys are sorted.

    If the duplicate hashes are too large to broadcast, filtering on them would require the shuffle
    this optimization is meant to avoid, so all records are sorted instead.
    """
    key_counts_df = key_loads(
        normalize_nulls(staging_df.select(*_STAGED_KEY)), _STAGED_KEY
    )
    duplicate_keys_df = materialize(key_counts_df.filter(F.col("load") > 1))
    order_by = [name for name in STAGING_COLUMNS if name not in SALE_KEY]

    def add_row_number(df: DataFrame) -> DataFrame:
        hot_keys = hot_keys_from_loads(duplicate_keys_df, _STAGED_KEY)
        return with_group_windows(
            df, SALE_KEY, order_by, {"row_num": row_number()}, hot_keys
        )

    if not is_broadcastable(duplicate_keys_df):
        return add_row_number(records)
    join_condition = F.xxhash64(*_STAGED_KEY) == duplicate_keys_df["key"]
    unique_df = records.join(duplicate_keys_df, join_condition, "left_anti").withColumn(
        "row_num", F.lit(1)
    )
    return add_row_number(
        records.join(duplicate_keys_df, join_condition, "left_semi")
    ).union(unique_df)
