"""Test cleaning of synthetic sale records against hand-computed results."""

from datetime import date

import pytest

from tallyhouse import schemas
from tallyhouse.housing import cleaning, market, quality, queries, tables
from tallyhouse.operators.cleaning import first_per_key, normalize_nulls, reshape
from tallyhouse.sources.datasets import read_table
from tallyhouse.sources.tables import Namespace
from tests.support import (
    assert_rows_equal,
    collect_column,
    create_df,
    stop_at,
    collect_tuples,
)


@pytest.fixture
def staging(spark):
    columns = ["uniqueid", "parcelid", "propertyaddress", "saledate", "saleprice"]
    columns += ["legalreference", "soldasvacant", "owneraddress"]
    rows = [
        (
            "9",
            "A",
            "1 OAK ST, ALTON",
            "May 7, 2015",
            "100",
            "L1",
            "Y",
            "1 OAK ST, ALTON, TN",
        ),
        ("10", "A", "", "may 07, 2015", "100", "L1", "n", "null"),
        (
            "11",
            "A",
            "2 OAK ST, ALTON",
            "June 1, 2016",
            "$1,200",
            "L2",
            "Yes",
            "2 OAK ST, ALTON",
        ),
        ("12", "B", "NULL", "February 30, 2015", "", "", "No", "PO BOX 4"),
        ("13", "B", "", "", "", "", "", ""),
        (
            "14",
            "",
            "5 ELM RD",
            "Jun 7, 2015",
            "50",
            "L3",
            "N",
            "UNIT 2, 5 ELM RD, BRAY, TN",
        ),
        ("15", "", "", "June 7 2015", "see deed", "L4", "?", ""),
    ]
    return create_df(
        spark, schemas.HOUSING_STAGING, [dict(zip(columns, row)) for row in rows]
    )


def collect_by_id(df, *columns):
    return {row[0]: row[1:] for row in collect_tuples(df, "uniqueid", *columns)}


def ids(df):
    return sorted(map(int, collect_column(df, "uniqueid")))


def test_null_tokens_apply_to_string_columns_only(spark):
    df = create_df(
        spark, "text string, number long", [("N/A", 0), (" n/a", 1), ("", 2)]
    )
    assert_rows_equal(
        normalize_nulls(df, ["n/a", "0"]), [(None, 0), (" n/a", 1), ("", 2)]
    )


def test_strict_date_conversion_rejects_invalid_dates(staging):
    with pytest.raises(ValueError, match="Cannot convert saledate to a date"):
        quality.audit_date_conversions(staging, strict=True).count()
    valid_df = quality.audit_date_conversions(
        staging.filter("uniqueid IN ('10', '13')"), strict=True
    )
    assert collect_by_id(valid_df, "saledate") == {
        "10": (date(2015, 5, 7),),
        "13": (None,),
    }


def test_address_fill_does_not_match_null_parcel_ids(staging):
    missing_df = quality.find_missing_addresses(staging)
    assert (ids(missing_df), ids(missing_df.filter("still_missing"))) == (
        [10, 12, 13, 15],
        [12, 13, 15],
    )
    assert_rows_equal(
        quality.find_fill_candidates(staging).select(
            "uniqueid", "donor_uniqueid", "filler"
        ),
        [
            ("10", "9", "1 OAK ST, ALTON"),
            ("10", "11", "2 OAK ST, ALTON"),
            ("12", "13", None),
            ("13", "12", None),
        ],
    )


def test_splits_addresses_with_too_few_or_too_many_commas(staging):
    cleaned_df = cleaning.clean(staging)
    assert tuple(cleaned_df.columns) == schemas.CLEANED_COLUMNS
    property_addresses = collect_by_id(cleaned_df, "property_address", "property_city")
    assert (property_addresses["10"], property_addresses["14"]) == (
        ("1 OAK ST", "ALTON"),
        ("5 ELM RD", "5 ELM RD"),
    )
    owner_addresses = collect_by_id(
        cleaned_df, "owner_address", "owner_city", "owner_state"
    )
    assert owner_addresses["11"] == ("2 OAK ST", " ALTON", " ALTON")
    assert owner_addresses["12"] == ("PO BOX 4",) * 3
    assert owner_addresses["14"] == ("UNIT 2", " 5 ELM RD", " TN")
    assert collect_by_id(
        cleaning.split_owner_address(staging, trim=True), "owner_state"
    )["9"] == ("TN",)


def test_deduplication_orders_ids_as_strings_and_treats_nulls_as_equal(staging):
    assert ids(cleaning.find_duplicates(staging)) == [9, 13]
    assert ids(cleaning.clean(staging, dedupe=True)) == [10, 11, 12, 14, 15]


def test_reshape_rejects_move_after_dropped_column(spark):
    with pytest.raises(ValueError, match="do not stay"):
        reshape(
            create_df(spark, "a long, b long", []), drop=["a"], move_after={"a": ["b"]}
        )


@pytest.mark.parametrize(
    "step",
    [
        normalize_nulls,
        cleaning.fill_addresses,
        cleaning.recode_vacancy,
        lambda df: first_per_key(df, ["parcelid", "saleprice"]),
    ],
)
def test_steps_are_idempotent_and_independent_of_partitioning(spark, odd_dir, step):
    staging_df = read_table(spark, odd_dir, "housing_staging")
    assert_rows_equal(step(step(staging_df.repartition(7))), step(staging_df))


def test_deduplicated_and_removed_records_reconcile_with_input(
    spark, namespace, odd_dir
):
    staging_df = read_table(spark, odd_dir, "housing_staging")
    deduplicated_df = tables.drop_duplicates(namespace, staging_df)
    removed_df = namespace.read(tables.REMOVED_DUPLICATES).drop("row_num")
    assert_rows_equal(
        deduplicated_df.union(removed_df), cleaning.apply_cleaning_rules(staging_df)
    )
    assert_rows_equal(
        cleaning.select_cleaned_columns(deduplicated_df),
        cleaning.clean(staging_df, dedupe=True),
    )


def test_accepted_and_quarantined_records_reconcile_with_input(namespace, staging):
    quality.validate(namespace, staging)
    quarantined_df = namespace.read(quality.QUARANTINED_RECORDS)
    assert collect_by_id(quarantined_df, "rules")["15"] == (
        ["missing_parcel", "bad_date", "bad_price", "bad_flag"],
    )
    assert_rows_equal(
        namespace.read(quality.ACCEPTED_RECORDS).union(quarantined_df.drop("rules")),
        staging,
    )


def test_final_table_casts_numeric_columns_and_counts_failures(namespace, staging):
    for _ in range(2):
        final_df = tables.build_final_table(namespace, staging)
    assert final_df.schema == schemas.FINAL_SALES
    assert_rows_equal(
        final_df.select("saleprice"), [(100,), (1200,), (None,), (50,), (None,)]
    )
    cast_failures_df = namespace.read(tables.CAST_FAILURES).filter("lost_values > 0")
    assert_rows_equal(cast_failures_df, [("saleprice", 4, 1)])


@pytest.mark.parametrize("step", ["_publish", "_rename"])
def test_clean_in_place_recovers_after_crash(namespace, staging, step):
    namespace.save("sales", staging)
    with stop_at(Namespace, step):
        tables.clean_in_place(namespace, "sales")
    tables.clean_in_place(namespace, "sales")
    assert_rows_equal(
        tables.clean_in_place(namespace, "sales"), cleaning.clean(staging)
    )


@pytest.fixture
def deeds(spark):
    columns = [
        "parcelid",
        "legalreference",
        "saledate",
        "saleprice",
        "totalvalue",
        "ownername",
    ]
    rows = [
        ("A", "L1", "May 7, 2015", "400", "10", "Ann"),
        ("B", "L1", "May 7, 2015", "400", "30", "Ann"),
        ("B", "L2", "May 7, 2016", "$900", "30", "bo  lee"),
        ("C", "L2", "May 7, 2016", "900", "", "Bo Lee"),
        ("D", "L3", "May 7, 2017", "50", "5", "ANN"),
    ]
    return create_df(
        spark, schemas.HOUSING_STAGING, [dict(zip(columns, row)) for row in rows]
    )


def test_allocates_deed_price_by_assessed_value_with_equal_split_fallback(deeds):
    allocations_df = market.allocate_deed_prices(deeds).select(
        "legalreference", "parcelid", "allocated_price"
    )
    assert_rows_equal(
        allocations_df,
        [
            ("L1", "A", 100.0),
            ("L1", "B", 300.0),
            ("L2", "B", 450.0),
            ("L2", "C", 450.0),
        ],
    )


def test_holdings_attribute_parcels_to_latest_buyer(deeds):
    holdings_df = market.aggregate_owner_holdings(deeds)
    assert_rows_equal(
        holdings_df,
        [("ANN", 2, 15, date(2017, 5, 7)), ("BO LEE", 2, 30, date(2016, 5, 7))],
    )


def test_chunked_parcel_sales_concatenate_to_full_list(spark, at_scale, odd_dir):
    chunks_by_parcel = {}
    for row in (
        queries.sales_by_parcel_in_parts(spark, odd_dir).orderBy("part").collect()
    ):
        chunks_by_parcel.setdefault(row.parcelid, []).extend(filter(None, [row.sales]))
    assert max(map(len, chunks_by_parcel.values())) > 1
    concatenated = [
        (parcel_id, ", ".join(chunks) or None)
        for parcel_id, chunks in chunks_by_parcel.items()
    ]
    assert_rows_equal(queries.sales_by_parcel(spark, odd_dir), concatenated)
