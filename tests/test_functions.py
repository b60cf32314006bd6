"""Test column expressions on edge cases that break naive implementations."""

import random
from datetime import date, datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import dates, numbers, text
from tests.support import collect_column, create_df


def evaluate_column_function(spark, function, inputs, data_type="string"):
    df = create_df(spark, f"value {data_type}", zip(inputs))
    return dict(
        zip(
            inputs,
            collect_column(df.select(function(F.col("value")).alias("out")), "out"),
        )
    )


@pytest.mark.parametrize("places", [2, 4])
def test_rounded_percent_matches_exact_arithmetic(spark, places):
    rng, scale = random.Random(places), 10**places
    pairs = [(23, 160), (-23, 160), (23, -160), (201, 20_000), (2**63 - 1, 2**62)]
    pairs += [
        (rng.randint(-(10**4), 10**4), rng.randint(1, 4_000)) for _ in range(3_000)
    ]
    # These values differ from a rounding tie by less than the precision of decimal division.
    pairs += [(10**11 * 29 + offset, 2 * 10**13 * scale) for offset in (-1, 0, 1)]

    def compute_expected(numerator, denominator):
        exact = Fraction(100 * numerator, denominator) * scale
        return int(abs(exact) + Fraction(1, 2)) * (1 if exact > 0 else -1) / scale

    percent_col = numbers.rounded_percent(F.col("part"), F.col("whole"), places).alias(
        "share"
    )
    actual = collect_column(
        create_df(spark, "part long, whole long", pairs).select(percent_col), "share"
    )
    assert actual == [compute_expected(*pair) for pair in pairs]


def test_percentages_are_null_for_zero_divisor_or_null_input(spark):
    df = create_df(spark, "a long, b long", [(1, 0), (1, None), (None, 1)])
    a, b = F.col("a"), F.col("b")
    percentages_df = df.select(numbers.percent(a, b), numbers.rounded_percent(a, b, 2))
    assert {value for row in percentages_df.collect() for value in row} == {None}


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            numbers.money,
            {"$1,200 ": 1200, "007": 7, "-5": None, "1.5": None, "$": None},
        ),
        (
            numbers.whole_number,
            {"9" * 12: 10**12 - 1, "9" * 13: None, "4\n": None, "٤": None},
        ),
        (
            numbers.decimal_number,
            {"0.25": 0.25, "3": 3.0, ".5": None, "1e3": None, "NaN": None},
        ),
        (text.canonical, {" a  b\tc ": "A B\tC", "é": "É", " ": "", None: None}),
        (
            dates.spelled_date,
            {
                "May 7, 2015": date(2015, 5, 7),
                "mAY 07, 2015": date(2015, 5, 7),
                "February 29, 2016": date(2016, 2, 29),
                **dict.fromkeys(
                    ["February 29, 2015", "Jun 7, 2015", "June 7 2015", "June 7, 15"]
                ),
                **dict.fromkeys(
                    [" May 7, 2015", "May 7, 2015\n", "May 0, 2015", "May 7, 20155"]
                ),
            },
        ),
        (
            dates.loose_date,
            {
                **dict.fromkeys(
                    ["June 7, 2015", " JUN. 7 15", "6/7/2015", "2015-06-07"],
                    date(2015, 6, 7),
                ),
                **dict.fromkeys(["not recorded", "June 31, 2015", ""]),
            },
        ),
    ],
)
def test_string_parsing_and_normalization(spark, function, expected):
    assert evaluate_column_function(spark, function, list(expected)) == expected


@pytest.mark.parametrize("word", ["null", "north america", "süd"])
def test_isin_ignores_case_but_not_whitespace(spark, word):
    expected = {
        word.upper(): True,
        word.title(): True,
        f"{word} ": False,
        "": False,
        None: None,
    }
    assert (
        evaluate_column_function(
            spark, lambda _: text.isin_ignore_case("value", [word]), list(expected)
        )
        == expected
    )


def test_extract_field_clamps_out_of_range_index(spark):
    def extract_fields(column):
        return F.array(*[text.extract_field(column, index) for index in (1, 2, -2, -1)])

    assert evaluate_column_function(spark, extract_fields, ["a", "a,b", "a,,c,d"]) == {
        "a": ["a", "a", "a", "a"],
        "a,b": ["a", "b", "a", "b"],
        "a,,c,d": ["a", "", "c", "d"],
    }


def test_digest_distinguishes_similar_tuples(spark):
    pairs = [("ab", "c"), ("a", "bc"), ("a", None), (None, "a"), ("a", ""), ("a", "-")]
    digests_df = create_df(spark, "a string, b string", pairs).select(
        text.digest(F.col("a"), F.col("b"))
    )
    assert digests_df.distinct().count() == len(pairs)


def test_date_functions_ignore_session_time_zone(spark):
    def build_date_struct(ts):
        return F.struct(
            dates.truncate_to_day(ts),
            dates.truncate_to_week(ts),
            dates.to_month_partition(ts),
        )

    dst_gap_timestamp = datetime(2018, 11, 4, 0, 30)
    actual = evaluate_column_function(
        spark, build_date_struct, [dst_gap_timestamp, None], "timestamp_ntz"
    )
    assert list(actual.values()) == [
        (date(2018, 11, 4), date(2018, 10, 29), 201811),
        (None, None, 0),
    ]
