"""Tests for address parsing. All addresses are synthetic."""

import random

from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.housing import addresses, queries
from tests.support import assert_rows_equal, create_df

OAK = {"house_number": "12", "street": "OAK ST"}
ALTON = {"city": "ALTON", "state": "TN"}

PARSED_ADDRESSES = {
    "12 OAK ST, ALTON, TN": OAK | ALTON,
    " 12  Oak Street,\tAlton,\N{NO-BREAK SPACE}tn ": OAK | ALTON,
    "12 Oak St. Alton TN 37201-1234": OAK | ALTON | {"postal_code": "37201-1234"},
    "12 OAK ST": OAK,
    "12 OAK ST,": OAK,
    "12 OAK CT": OAK | {"street": "OAK CT"},
    "12 OAK ST, REAR, ALTON FALLS": OAK | {"unit": "REAR", "city": "ALTON FALLS"},
    "12 OAK ST UNIT 220, REAR, ALTON, TN": OAK | ALTON | {"unit": "UNIT 220 REAR"},
    "SUITE 105, 12 OAK ST, ALTON, TN": OAK | ALTON | {"unit": "STE 105"},
    "12 Oak St Apartment #4B, Alton TN": OAK | ALTON | {"unit": "APT 4B"},
    "12 OAK ST #7": OAK | {"unit": "UNIT 7"},
    "C/O FRONT OFFICE\n12 OAK ST, ALTON, TN": OAK | ALTON | {"care_of": "FRONT OFFICE"},
    "P.O. Box 42559": {"po_box": "42559"},
    "PO BOX 9, ALTON, TN": ALTON | {"po_box": "9"},
    "PO BOX 9, ALTON TN": ALTON | {"po_box": "9"},
    "PO BOX ": {"unparsed": "PO BOX"},
    "12 OAK ST, ALTON, TENNESSEE": OAK | ALTON,
    "12 OAK ST, ALTON, TN, USA": OAK | ALTON | {"country": "USA"},
    "12 OAK ST, ALTON 37201": OAK | {"city": "ALTON", "postal_code": "37201"},
    "12 OAK ST, NEW YORK": OAK | {"city": "NEW YORK"},
    "12 OAK ST, FL 33101": OAK | {"state": "FL", "postal_code": "33101"},
    "12 OLD HWY 96": OAK | {"street": "OLD HWY 96"},
    "12 GREEN COVE LOOP": OAK | {"street": "GREEN COVE LOOP"},
    "12 OAK ST, 2ND FLOOR": OAK | {"unit": "FLR 2"},
    "12 OAK ST, FL 2, ALTON": OAK | {"unit": "FLR 2", "city": "ALTON"},
    "12 OAK ST, BY THE MILL, ALTON, TN": OAK | ALTON | {"unparsed": "BY THE MILL"},
    "12 OAK ST, GATE 4": OAK | {"unparsed": "GATE 4"},
    "n/a": {"unparsed": "N/A"},
    "\\N": {"unparsed": "\\N"},
    "12 BOX ELDER ROAD": OAK | {"street": "BOX ELDER RD"},
    "12 NORTH COURT": OAK | {"street": "NORTH CT"},
    "12 North Court Avenue West, Front Royal": OAK
    | {"street": "N COURT AVE W", "city": "FRONT ROYAL"},
    "12B UNITY WAY, STEELE": {
        "house_number": "12B",
        "street": "UNITY WAY",
        "city": "STEELE",
    },
    "OLD MILL LANE, ALTON, TN": ALTON | {"street": "OLD MILL LN"},
    " ": {},
}


def test_parses_addresses_into_components(spark):
    parsed_df = addresses.parse_addresses(
        create_df(spark, "address string", zip(PARSED_ADDRESSES)), "address"
    )
    rows = parsed_df.collect()
    columns = (*addresses.ADDRESS_COMPONENTS, "unparsed")
    assert {
        row.address: {c: row[c] for c in columns if row[c] is not None} for row in rows
    } == PARSED_ADDRESSES
    statuses = {row.address: row.status for row in rows}
    examples = ("PO BOX 9, ALTON TN", "12 OAK ST, GATE 4", "n/a")
    assert [statuses[address] for address in examples] == [
        "parsed",
        "partial",
        "no_address",
    ]


def test_parsing_preserves_all_tokens(spark):
    rng = random.Random(3)
    fragments = "12|7B|OAK|MILL|ST|RD|N|APT 4|REAR|PO BOX 9|PO BOX 31|C/O ANN|TN|37201|USA|N/A".split(
        "|"
    )
    raw_addresses = [
        "".join(
            fragment + rng.choice([" ", ", "])
            for fragment in rng.sample(fragments, rng.randint(1, 7))
        )
        for _ in range(1_500)
    ]
    for row in addresses.parse_addresses(
        create_df(spark, "address string", zip(raw_addresses)), "address"
    ).collect():
        output_text = (
            " ".join(row[c] or "" for c in (*addresses.ADDRESS_COMPONENTS, "unparsed"))
            + " PO BOX C/O"
        )
        assert set(row.address.replace(",", " ").split()) <= set(
            output_text.replace(",", " ").split()
        )


def test_parsing_handles_formatting_variations(spark):
    rng, records = random.Random(2), []
    for house_number in map(str, range(1, 400)):
        suffix, abbreviation = rng.choice(list(addresses.STREET_SUFFIXES.items()))
        name = rng.choice(["OAK", "ÉGLISE", "RED HILL"])
        city = rng.choice(["BRAY", "EL SOL"])
        unit = rng.choice([None, "STE 5", "APT C"])
        state = rng.choice([None, "TN", "CT"])
        street = f"{house_number} {name} {rng.choice([suffix, abbreviation])}"
        lines = rng.choice([[unit, street], [street, unit], [f"{street} {unit or ''}"]])
        separator = rng.choice([",", ", ", " ,\t", ",, ", "\n"])
        raw_address = separator.join(filter(None, [*lines, city, state]))
        raw_address = rng.choice([str.upper, str.lower, str.title])(raw_address)
        records.append(
            (
                raw_address.replace(" ", "  "),
                house_number,
                f"{name} {abbreviation}",
                unit,
                city,
                state,
            )
        )

    df = create_df(spark, "address string", [record[:1] for record in records])
    parsed_df = addresses.parse_addresses(df, "address")
    columns = ["address", "house_number", "street", "unit", "city", "state"]
    assert_rows_equal(parsed_df.select(columns), records)


def test_fills_city_and_state_only_when_unambiguous(spark, either_scale):
    address_pairs = [
        *[("12 OAK ST", "null")] * 8,
        ("5 ELM RD", "12 Oak Street, Alton, TN"),
        ("5 ELM RD, BRAY", "5 ELM RD, ALTON, TN"),
    ]
    records = [
        {"propertyaddress": prop_addr, "owneraddress": owner_addr}
        for prop_addr, owner_addr in address_pairs
    ]
    standardized_df = addresses.standardize_addresses(
        create_df(spark, schemas.HOUSING_STAGING, records)
    )
    assert_rows_equal(
        standardized_df.select("address_kind", "standard_address", "completed"),
        [
            *[("property", "12 OAK ST, ALTON, TN", True)] * 8,
            ("owner", "12 OAK ST, ALTON, TN", False),
            ("property", "5 ELM RD", False),
            ("property", "5 ELM RD, BRAY", False),
            ("owner", "5 ELM RD, ALTON, TN", False),
        ],
    )


def test_standardized_addresses_reparse_to_same_components(spark, sample_dir):
    standardized_df = queries.standard_addresses(spark, sample_dir)
    reparsed_df = addresses.parse_addresses(
        standardized_df.select("standard_address"), "standard_address"
    )
    columns = [c for c in addresses.ADDRESS_COMPONENTS if c != "care_of"]
    assert_rows_equal(reparsed_df.select(columns), standardized_df.select(columns))
    unparsed_df = standardized_df.filter("status = 'no_address'").filter(
        ~F.upper("address").isin(*addresses.PLACEHOLDERS)
    )
    assert unparsed_df.count() <= 0.001 * standardized_df.count()
