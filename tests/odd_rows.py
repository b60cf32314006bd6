"""Generate small random tables with nulls, duplicates, ties, hot keys and malformed text.

All names, addresses and figures are synthetic, and the corruption is deliberate.
"""

import random
from datetime import datetime, timedelta

from pyspark.sql.types import StructType

from tallyhouse import schemas

_LOCATIONS = [
    *[("Asia", "India")] * 6,
    *[("Europe", "Norland")] * 3,
    ("Asia", "INDIA"),
    ("Asia", "India "),
    ("Oceania", "Indiana Isle"),
    ("Africa", "Índia"),
    ("Africa", "Norland"),
    ("World", 'Zeta, "the" Isle'),
    ("", "oceania"),
    ("Asia", "Asia"),
    (None, "Europe"),
    (None, "World"),
    ("Europe", None),
]

_NULLS = [None, "", "null", "NuLL"]
_NUMBERS = [
    "0",
    "7",
    "100",
    "2500",
    "007",
    "1.5",
    "-3",
    " 4",
    "4\n",
    "1" * 13,
    "n/a",
    r"\N",
]
_STAGING_VALUES = {
    "parcelid": [*["HOT"] * 12, "hot", "HOT ", *(f"P{i}" for i in range(22))],
    "landuse": ["HOUSE", "HOUSE", "VACANT LOT", "VACANT  LOT"],
    "propertyaddress": [
        "1 OAK ST, ALTON",
        "1 OAK ST, alton ",
        "1 OAK ST",
        "2 ELM RD, REAR, BRAY",
        "2 ELM RD,",
        "2 ELM RD,\tBRAY",
        "É ROW,\N{NO-BREAK SPACE}BRAY",
        " ",
    ],
    "saledate": [
        *["May 7, 2015"] * 4,
        "may 07, 2015",
        "JUNE 30, 2015",
        "February 29, 2016",
        "October 16, 2016",
        "January 1, 2019",
        "March 3, 0987",
        "February 30, 2015",
        "May 7, 0000",
        "Jun 7, 2015",
        "June 7 2015",
        "June 7, 15",
        "2015-06-07",
        " May 7, 2015",
        "May 7, 2015\n",
    ],
    "saleprice": [
        *["1000"] * 4,
        "$1,000 ",
        "90000",
        "120000",
        "999999999999",
        *_NUMBERS,
    ],
    "legalreference": [*["L0"] * 6, *(f"L{i}" for i in range(40))],
    "soldasvacant": ["Y", "y", "N", "n", "Yes", "No", "YES", "Y ", "?"],
    "ownername": [
        "ANN LEE",
        " ann  lee",
        "ANN LEA",
        "ANN LE",
        "AN LEA",
        "ÄNN LEE",
        "𝔸NN LEE",
    ]
    + ["NAN LEE", " ", "B", "BO", "X" * 300, "X" * 150 + "Y" + "X" * 150],
    "owneraddress": [
        "1 OAK ST, ALTON, TN",
        "1 oak st,  alton, tn",
        "PO BOX 4",
        "A, B",
        "A,,C,D",
    ],
}

_CSV_FIELDS = {
    schemas.TEXT: [
        "India",
        "Asia",
        '"a, b"',
        '"say ""x"""',
        '""""',
        '"a\nb"',
        r"\N",
        " ",
        "NULL",
    ],
    schemas.LONG: ["0", "-12", "160", '"23"', "9" * 12],
    schemas.DOUBLE: ["1", "-0.5", "2.5e-3", '"7E+2"'],
    schemas.TIMESTAMP: ["2021-03-01", '"2021-03-02 00:00:00"', "2020-02-29 23:59:59"],
}
_BAD_CSV_FIELDS = [
    "5.0",
    "null",
    " 1",
    "+1",
    "1.",
    ".5",
    "9" * 19,
    "2021-02-30",
    "2021-3-1",
]
_BAD_CSV_FIELDS += [
    "2021-03-01 24:00:00",
    "2021-03-01T00:00:00",
    '"cut',
    'a"b',
    '"a"b',
    "1\n",
]


def all_tables(seed: int) -> dict[str, list[dict]]:
    """Generate records for every input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "daily_deaths": _add_duplicates(
            rng, [_generate_report(rng) for _ in range(500)]
        ),
        "daily_vaccinations": _add_duplicates(
            rng, [_generate_metrics(rng) for _ in range(400)]
        ),
        "daily_revisions": _add_duplicates(
            rng, [_generate_revision(rng, i) for i in range(150)]
        ),
        "housing_staging": _add_duplicates(
            rng, [_generate_sale(rng) for _ in range(300)]
        ),
        "housing_changes": _add_duplicates(
            rng, [_generate_sale_change(rng, i) for i in range(120)]
        ),
        "deaths_csv": _generate_csv_lines(rng, schemas.DAILY_DEATHS),
        "vaccinations_csv": _generate_csv_lines(rng, schemas.DAILY_VACCINATIONS),
        "housing_csv": _generate_csv_lines(rng, schemas.HOUSING_STAGING),
    }


def _add_duplicates(rng: random.Random, records: list[dict]) -> list[dict]:
    records = records + rng.sample(records, len(records) // 10) + records[:2] * 8
    rng.shuffle(records)
    return records


def _generate_count(rng: random.Random, upper_bound: int) -> int | None:
    return rng.choice([None, 0, -rng.randrange(9), *[rng.randrange(upper_bound)] * 7])


def _generate_key(rng: random.Random) -> dict:
    continent, location = rng.choice(_LOCATIONS)
    offset = timedelta(days=rng.randrange(45), hours=rng.choice([0] * 9 + [13]))
    date = rng.choice(
        [None, datetime(2021, 1, 4), *[datetime(2020, 12, 20) + offset] * 14]
    )
    return {"continent": continent, "location": location, "date": date}


def _generate_report(rng: random.Random) -> dict:
    population = rng.choice([None, 0, -160, 3_000_000_000, *[160, 1000] * 12])
    count_columns = ("total_cases", "new_cases", "total_deaths", "new_deaths")
    return (
        _generate_key(rng)
        | {"population": population}
        | {c: _generate_count(rng, 200) for c in count_columns}
    )


def _generate_metrics(rng: random.Random) -> dict:
    count_columns = (
        "new_tests",
        "total_vaccinations",
        "people_fully_vaccinated",
        "new_vaccinations",
    )
    double_columns = [
        c.name for c in schemas.DAILY_VACCINATIONS if c.dataType == schemas.DOUBLE
    ]
    special_values = [None, float("nan"), float("inf")]
    indicators = {
        name: rng.choice([*special_values, rng.uniform(1, 90)])
        for name in double_columns
    }
    return (
        _generate_key(rng)
        | {name: _generate_count(rng, 900) for name in count_columns}
        | indicators
    )


def _generate_event(rng: random.Random) -> tuple[datetime, str]:
    event_time = datetime(2021, 3, 1) + timedelta(days=rng.randrange(4))
    return event_time, rng.choice(
        ["upsert", "upsert", "upsert", "delete", "DELETE", ""]
    )


def _generate_revision(rng: random.Random, revision_id: int) -> dict:
    issued_at, change_kind = _generate_event(rng)
    return _generate_report(rng) | {
        "revision_id": revision_id,
        "issued_at": issued_at,
        "change_kind": change_kind,
    }


def _generate_sale(rng: random.Random) -> dict:
    record = {}
    for name in schemas.STAGING_COLUMNS:
        values = (
            [str(rng.randrange(200))]
            if name == "uniqueid"
            else _STAGING_VALUES.get(name, _NUMBERS)
        )
        null_rate = 0.4 if name in ("propertyaddress", "legalreference") else 0.1
        record[name] = rng.choice(_NULLS if rng.random() < null_rate else values)
    return record


def _generate_sale_change(rng: random.Random, change_id: int) -> dict:
    changed_at, change_kind = _generate_event(rng)
    return _generate_sale(rng) | {
        "change_id": change_id,
        "changed_at": changed_at,
        "change_kind": change_kind,
    }


def _generate_csv_lines(rng: random.Random, schema: StructType) -> list[dict]:
    def generate_line() -> str:
        fields = [rng.choice(["", '""', *_CSV_FIELDS[c.dataType] * 3]) for c in schema]
        for _ in range(rng.choice([0, 0, 1, 2])):
            fields[rng.randrange(8)] = rng.choice(_BAD_CSV_FIELDS)
        row_variants = [
            fields[:-1],
            [*fields, "x"],
            [],
            [" "],
            schema.names,
            *[fields] * 15,
        ]
        return ",".join(rng.choice(row_variants))

    header = ",".join(schema.names)
    files = {
        "plain.csv": [header, *(generate_line() for _ in range(80))],
        "_odd name+[1]é%20.csv": [
            "\N{BYTE ORDER MARK}other",
            *(generate_line() for _ in range(40)),
        ],
        "blank first line.csv": ["", *(generate_line() for _ in range(10))],
        "header only.csv": [header],
    }
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
