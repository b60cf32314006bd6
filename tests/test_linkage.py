"""Record linkage on synthetic sales, with the ground truth withheld from the model."""

import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations
from string import ascii_uppercase

import pytest
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.learning import comparisons, linkage, queries
from tallyhouse.learning.match_model import MatchModel
from tallyhouse.operators import sieve
from tallyhouse.sources.folders import materialize
from tests.support import create_df, fetch_sql_rows, collect_tuples


def generate_sales(rng):
    """Yield distinct sales, including resales, multi-parcel deeds and one hot-key parcel."""

    def random_word():
        return "".join(rng.choices(ascii_uppercase, k=7))

    parcels = [
        {
            "parcelid": f"P{i:04}",
            "propertyaddress": f"{rng.randrange(1, 999)} {random_word()} ST, ALTON",
            "totalvalue": str(rng.randrange(50, 900) * 500),
        }
        for i in range(700)
    ]
    owners = [f"{random_word()}, {random_word()}" for _ in range(900)] + [
        "BIG HOLDINGS"
    ] * 90
    for i in range(1_500):
        day = date(2013, 1, 1) + timedelta(days=rng.randrange(2_500))
        deed = {
            "legalreference": f"D{i}",
            "saledate": f"{day:%B} {day.day}, {day.year}",
            "saleprice": str(rng.randrange(50, 900) * 500),
            "ownername": rng.choice(owners),
        }
        sold_parcels = (
            parcels[:1] if i % 3 == 0 else rng.sample(parcels, rng.choice([1, 1, 3]))
        )
        yield from (parcel | deed for parcel in sold_parcels)


def duplicate_with_typos(rng, sale):
    """Return a duplicate of the sale with two corrupted fields."""
    typo_index = rng.randrange(len(sale["ownername"]))
    corruptions = {
        "ownername": (
            sale["ownername"][:typo_index] + sale["ownername"][typo_index + 1 :]
        ).title(),
        "propertyaddress": sale["propertyaddress"].replace(" ST, ALTON", "  Street"),
        "saleprice": rng.choice([sale["saleprice"] + "0", "see deed"]),
        "saledate": rng.choice([sale["saledate"].replace(",", ""), ""]),
        "legalreference": "null",
        "parcelid": "",
    }
    return sale | dict(rng.sample(sorted(corruptions.items()), 2))


@pytest.fixture(scope="module")
def delivery(spark):
    """Return the staging DataFrame and the ground-truth sales, indexed by ``uniqueid``."""
    rng = random.Random(9)
    sales = list(generate_sales(rng))
    duplicated_sales = rng.choices(sales, k=300)
    originals = [
        sale | {"parcelid": ""} if rng.random() < 0.03 else sale for sale in sales
    ]
    records = originals + [duplicate_with_typos(rng, sale) for sale in duplicated_sales]
    records_with_ids = [
        record | {"uniqueid": str(i)} for i, record in enumerate(records)
    ]
    return (
        create_df(spark, schemas.HOUSING_STAGING, records_with_ids),
        sales + duplicated_sales,
    )


@pytest.fixture(scope="module")
def linked(delivery):
    """Return each linked row paired with its ground-truth sale."""
    staging_df, sales = delivery
    return [
        (row, sales[int(row.uniqueid)])
        for row in linkage.link_records(staging_df).collect()
    ]


def pairs_within_groups(group_ids):
    members = defaultdict(list)
    for index, group_id in enumerate(group_ids):
        members[group_id].append(index)
    return {pair for indices in members.values() for pair in combinations(indices, 2)}


def test_links_duplicates_but_not_resales_or_multi_parcel_deeds(linked):
    predicted_pairs = pairs_within_groups(row.sale_id for row, _ in linked)
    true_pairs = pairs_within_groups(
        (sale["parcelid"], sale["legalreference"]) for _, sale in linked
    )
    assert len(predicted_pairs & true_pairs) >= 0.98 * len(predicted_pairs)
    assert len(predicted_pairs & true_pairs) >= 0.95 * len(true_pairs)


def test_blocking_keys_find_every_match_from_all_pairs_comparison(delivery, linked):
    records_df = materialize(linkage.standardize_records(delivery[0]))
    model = MatchModel.fit(
        comparisons.build_training_pairs(linkage.build_sale_profiles(records_df))
    )
    left_df, right_df = (
        records_df.select(F.struct("*").alias(name)) for name in ("a", "b")
    )
    pairs_df = comparisons.compare_pairs(
        left_df.repartition(8).join(
            right_df, F.col("a.record_id") < F.col("b.record_id")
        )
    )
    levels_df = materialize(
        pairs_df.withColumns({side: F.col(side)["record_id"] for side in ("a", "b")})
    )
    matches = collect_tuples(
        model.score(levels_df).filter("match_probability >= 0.9 AND NOT apart"),
        "a",
        "b",
    )
    sale_ids = {row.record_id: row.sale_id for row, _ in linked}
    assert sum(sale_ids[a] == sale_ids[b] for a, b in matches) == len(matches) > 200


def test_missing_parcel_ids_are_recovered(linked):
    missing = [
        (row.resolved_parcelid, sale) for row, sale in linked if not row.parcelid
    ]
    recovered = [
        resolved_id == sale["parcelid"] for resolved_id, sale in missing if resolved_id
    ]
    assert len(recovered) >= 0.9 * len(missing) > 100
    assert all(recovered)


def test_candidate_pairs_scale_linearly_with_units_in_building(spark):
    sale = {"legalreference": "D1", "saledate": "May 7, 2015", "saleprice": "100"}
    records = [
        sale | {"parcelid": parcel, "propertyaddress": f"6 FIR ST UNIT {unit}, COLE"}
        for unit in range(1, 61)
        for parcel in (f"P{unit}", "")
    ]
    staging_df = create_df(spark, schemas.HOUSING_STAGING, records)
    profiles_df = linkage.build_sale_profiles(linkage.standardize_records(staging_df))
    assert comparisons.find_sale_candidates(profiles_df).count() == 60
    assert comparisons.find_property_candidates(profiles_df).count() == 60


@pytest.mark.parametrize(("word_bits", "most_passing"), [(20, 210), (2, 5_000)])
def test_bloom_filter_has_no_false_negatives(
    spark, monkeypatch, word_bits, most_passing
):
    monkeypatch.setattr(sieve, "_WORD_BITS", word_bits)
    passing, rejected = sieve.split_by_bloom_filter(
        spark.range(5_000), spark.range(200), "id"
    )
    passing, rejected = ([row.id for row in df.collect()] for df in (passing, rejected))
    assert sorted(passing + rejected) == list(range(5_000))
    assert set(range(200)) <= set(passing) and len(passing) <= most_passing


class TestHandMadeCases:
    NAMES = (
        "parcelid propertyaddress legalreference saledate saleprice totalvalue".split()
    )
    CASES = {
        "cities": [
            ("A", "1 OAK ST, COLE"),
            ("", "1 OAK ST, COLE"),
            ("", "1 OAK ST, BRAY"),
        ],
        "copies": [
            (p, "2 ASH ST, COLE", "D1", "May 7, 2015", "100", "90")
            for p in ["B", *[""] * 6]
        ],
        "resales": [
            (p, "3 ELM ST, COLE", f"R{n}", f"May 7, 201{n}", f"{n}50", "80")
            for n, p in enumerate(["C", "", "", ""], start=3)
        ],
        "units": [
            (p, f"6 FIR ST {unit}, COLE", "D2", "May 9, 2015", "700", "70")
            for p, unit in [
                ("U1", "UNIT 1"),
                ("U2", "UNIT 2"),
                ("", "#2"),
                ("", "UNIT 3"),
                ("", ""),
            ]
        ],
    }

    @pytest.fixture(scope="class")
    @classmethod
    def outcome(cls, spark):
        """Map each case to its resolved parcel IDs, in input order, and distinct sale count."""
        records = [
            dict(zip(cls.NAMES, row), uniqueid=f"{case} {i}")
            for case, rows in cls.CASES.items()
            for i, row in enumerate(rows)
        ]
        rows_by_case = defaultdict(list)
        linked_df = linkage.link_records(
            create_df(spark, schemas.HOUSING_STAGING, records)
        )
        for row in linked_df.orderBy("uniqueid").collect():
            rows_by_case[row.uniqueid.split()[0]].append(row)
        return {
            case: (
                [row.resolved_parcelid for row in rows],
                len({row.sale_id for row in rows}),
            )
            for case, rows in rows_by_case.items()
        }

    def test_parcel_id_is_not_resolved_from_same_street_in_another_city(self, outcome):
        assert outcome["cities"] == (["A", "A", None], 3)

    def test_all_duplicates_inherit_parcel_id_of_their_sale(self, outcome):
        assert outcome["copies"] == (["B"] * 7, 1)

    def test_resales_resolve_parcel_id_by_address(self, outcome):
        assert outcome["resales"] == (["C"] * 4, 4)

    def test_units_on_same_deed_are_not_merged(self, outcome):
        assert outcome["units"] == (["U1", "U2", "U2", None, None], 3)


def test_every_record_is_accounted_for(spark, data_dir):
    actual = queries.linked_records(spark, data_dir).collect()
    [(record_count,)] = fetch_sql_rows(data_dir, "SELECT count(*) FROM housing_staging")
    assert sum(row.copies for row in actual) == record_count
    assert sum(row.sale_records for row in actual if not row.is_duplicate) == len(
        actual
    )
    assert all(0 <= (row.match_probability or 0) <= 1 for row in actual)
    assert all(row.resolved_parcelid == row.parcelid for row in actual if row.parcelid)
