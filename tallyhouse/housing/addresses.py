"""Parse free-form addresses into standardized components.

A naive comma split treats ``SUITE 105`` as a street, ``REAR`` as a city and a street-only address
as its own city. This parser first extracts the components that can appear anywhere by keyword, then
reads the remainder as street, city and state, in that order. Unrecognized text is returned in
``unparsed``. All parsing uses native Spark expressions.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.cleaning import normalize_nulls
from tallyhouse.operators.skew import repartition_if_small, lookup_join
from tallyhouse.sources.folders import materialize

# Postal abbreviations for street suffixes, directions and unit designators.
STREET_SUFFIXES = {
    "ALLEY": "ALY",
    "AV": "AVE",
    "AVENUE": "AVE",
    "BOULEVARD": "BLVD",
    "CIRCLE": "CIR",
    "COURT": "CT",
    "COVE": "CV",
    "DRIVE": "DR",
    "HIGHWAY": "HWY",
    "LANE": "LN",
    "LOOP": "LOOP",
    "PARKWAY": "PKWY",
    "PIKE": "PIKE",
    "PLACE": "PL",
    "ROAD": "RD",
    "ROUTE": "RTE",
    "SQUARE": "SQ",
    "STREET": "ST",
    "TERRACE": "TER",
    "TRAIL": "TRL",
    "WAY": "WAY",
}
DIRECTIONS = {
    "NORTH": "N",
    "NORTHEAST": "NE",
    "EAST": "E",
    "SOUTHEAST": "SE",
    "SOUTH": "S",
    "SOUTHWEST": "SW",
    "WEST": "W",
    "NORTHWEST": "NW",
}
UNIT_DESIGNATORS = {
    "APARTMENT": "APT",
    "BUILDING": "BLDG",
    "FL": "FLR",
    "FLOOR": "FLR",
    "LOT": "LOT",
    "ROOM": "RM",
    "SUITE": "STE",
    "UNIT": "UNIT",
}
UNNUMBERED_UNITS = ("BASEMENT", "FRONT", "LOWER", "REAR", "SIDE", "UPPER")

# Maps US state names and the District of Columbia to their postal abbreviations.
STATES = {
    entry[3:]: entry[:2]
    for entry in (
        "AL ALABAMA,AK ALASKA,AZ ARIZONA,AR ARKANSAS,CA CALIFORNIA,CO COLORADO,CT CONNECTICUT,"
        "DE DELAWARE,DC DISTRICT OF COLUMBIA,FL FLORIDA,GA GEORGIA,HI HAWAII,ID IDAHO,IL ILLINOIS,"
        "IN INDIANA,IA IOWA,KS KANSAS,KY KENTUCKY,LA LOUISIANA,ME MAINE,MD MARYLAND,"
        "MA MASSACHUSETTS,MI MICHIGAN,MN MINNESOTA,MS MISSISSIPPI,MO MISSOURI,MT MONTANA,"
        "NE NEBRASKA,NV NEVADA,NH NEW HAMPSHIRE,NJ NEW JERSEY,NM NEW MEXICO,NY NEW YORK,"
        "NC NORTH CAROLINA,ND NORTH DAKOTA,OH OHIO,OK OKLAHOMA,OR OREGON,PA PENNSYLVANIA,"
        "RI RHODE ISLAND,SC SOUTH CAROLINA,SD SOUTH DAKOTA,TN TENNESSEE,TX TEXAS,UT UTAH,"
        "VT VERMONT,VA VIRGINIA,WA WASHINGTON,WV WEST VIRGINIA,WI WISCONSIN,WY WYOMING"
    ).split(",")
}
# State names that are parsed as the city when no other city is given.
_AMBIGUOUS_STATE_NAMES = ("NEW YORK", "WASHINGTON")

# Common placeholders for a missing address.
PLACEHOLDERS = ("N/A", "NA", "\\N", "NONE", "NULL", "UNKNOWN", "-", "--", "?")

ADDRESS_COMPONENTS = (
    *("care_of", "house_number", "street", "unit", "po_box"),
    *("city", "state", "postal_code", "country"),
)


def _build_abbreviation_pattern(abbreviations: Mapping[str, str]) -> str:
    return "(?:" + "|".join(sorted({*abbreviations, *abbreviations.values()})) + r")\b"


# These patterns expect normalized text: comma-separated fields with no surrounding spaces.
_SUFFIX = _build_abbreviation_pattern(STREET_SUFFIXES)
_DIRECTION = _build_abbreviation_pattern(DIRECTIONS)
_FIELD_START, _FIELD_END = "(?<![^,])", "(?![^,])"
_CARE_OF = rf"{_FIELD_START}(?:C/O|ATTN:?) ([^,]*)"
_BOX_WORDS = r"\b(?:P ?O|POST OFFICE) ?BOX\b"
_BOX = rf"(?:{_BOX_WORDS}|{_FIELD_START}BOX(?= \d)) ?#?(\d[\w-]*)"
_ORDINAL_FLOOR = r"\b(\d+)(?:ST|ND|RD|TH) (?:FLOOR|FLR|FL)\b"
# FL followed by a postal code means Florida, not floor.
_UNIT_DESIGNATOR = rf"\b(?!FL \d{{5}}){_build_abbreviation_pattern(UNIT_DESIGNATORS)}"
_NUMBERED_UNIT = (
    rf"(?:{_UNIT_DESIGNATOR} #?|# ?)(?:[A-Z]?-?\d[\w-]*|[A-Z])\b|{_ORDINAL_FLOOR}"
)
_BARE_UNIT = f"(?:{'|'.join(UNNUMBERED_UNITS)}){_FIELD_END}"
# An unnumbered unit is its own field or follows the street. A leading lookahead is much faster.
_UNIT = rf"{_NUMBERED_UNIT}|\b(?={_BARE_UNIT})(?:{_FIELD_START}|(?<=\d | {_SUFFIX} )){_BARE_UNIT}"
_POSTAL_DIGITS = r"\d{5}(?:-\d{4})?$"
_POSTAL_CODE = rf"[ ,]({_POSTAL_DIGITS})"
_COUNTRY = "(?:U ?S(?: ?A)?|UNITED STATES(?: OF AMERICA)?)$"
_HOUSE_NUMBER = r"^(\d+[A-Z]?(?:-\d+[A-Z]?)?(?: \d/\d)?) "
_STATE = r"^([A-Z]{2})$"

# Cheap pre-filter for the components that are extracted first. Most addresses contain none.
_MARKER_WORDS = (
    "ATTN",
    "C/O",
    *UNIT_DESIGNATORS,
    *UNIT_DESIGNATORS.values(),
    *UNNUMBERED_UNITS,
)
_MARKER = (
    rf"[ ,](?:(?:{'|'.join(_MARKER_WORDS)})\b|(?:P?O)?BOX|{_POSTAL_DIGITS}|{_COUNTRY})"
)


def parse_addresses(df: DataFrame, column: str) -> DataFrame:
    """Add the :data:`ADDRESS_COMPONENTS` parsed from ``column``, uppercased and null if absent.

    ``unparsed`` holds unrecognized fields. ``status`` is ``no_address`` if there is neither a
    street nor a PO box, ``partial`` if any fields are unparsed, and ``parsed`` otherwise.
    """
    normalized = F.upper(F.translate(column, "\n\r\t\N{NO-BREAK SPACE}.", ",,  "))
    parsed_df = _extract_marked_components(
        df.withColumn("_rest", _normalize_separators(normalized))
    )
    parsed_df = _split_street_and_city(_extract_state(parsed_df))
    status = (
        F.when(F.coalesce("street", "po_box").isNull(), "no_address")
        .when(F.isnull("unparsed"), "parsed")
        .otherwise("partial")
    )
    standardized = {
        "street": _standardize_street(F.col("street")),
        "unit": _standardize_unit(F.col("unit")),
    }
    parsed_df = parsed_df.withColumns(standardized | {"status": status})
    return parsed_df.select(*df.columns, *ADDRESS_COMPONENTS, "unparsed", "status")


def fill_missing_city_state(parsed_df: DataFrame) -> DataFrame:
    """Fill a missing city or state when rows with the same house number and street agree on it.

    The ``completed`` column flags the rows that were filled.
    """
    join_keys = ["house_number", "street"]
    has_single_city = F.min("city") == F.max("city")
    has_single_state = F.min("state") == F.max("state")
    lookup_df = (
        parsed_df.dropna(subset=join_keys)
        .groupBy(join_keys)
        .agg(
            F.when(has_single_city, F.min("city")).alias("known_city"),
            F.when(has_single_city & has_single_state, F.min("state")).alias(
                "known_state"
            ),
        )
    )
    city = F.coalesce("city", "known_city")
    state = F.coalesce("state", "known_state")
    is_unchanged = city.eqNullSafe(F.col("city")) & state.eqNullSafe(F.col("state"))
    return (
        lookup_join(parsed_df, lookup_df, join_keys)
        .withColumns({"city": city, "state": state, "completed": ~is_unchanged})
        .select(*parsed_df.columns, "completed")
    )


def standardize_addresses(staging_df: DataFrame) -> DataFrame:
    """Return one parsed and standardized row per non-null property or owner address."""
    records = staging_df.select(
        "uniqueid", "parcelid", "propertyaddress", "owneraddress"
    )
    addresses_df = (
        normalize_nulls(repartition_if_small(records))
        .toDF("uniqueid", "parcelid", "property", "owner")
        .unpivot(
            ["uniqueid", "parcelid"], ["property", "owner"], "address_kind", "address"
        )
        .filter(F.col("address").isNotNull())
    )
    filled_df = fill_missing_city_state(
        materialize(parse_addresses(addresses_df, "address"))
    )
    fields = [
        F.concat_ws(" ", "house_number", "street", "unit"),
        F.concat(F.lit("PO BOX "), "po_box"),
        F.col("city"),
        F.concat_ws(" ", "state", "postal_code"),
        F.col("country"),
    ]
    standardized = F.concat_ws(", ", *map(_blank_as_null, fields))
    return filled_df.withColumn("standard_address", _blank_as_null(standardized))


def _extract_marked_components(df: DataFrame) -> DataFrame:
    """Move addressee, PO box, unit, country and postal code from ``_rest`` to their own columns."""
    remainder = F.col("_rest")
    marked = F.col("_marked")

    def extract_all(pattern: str, group: int, separator: str) -> Column:
        matches = F.regexp_extract_all(marked, F.lit(pattern), group)
        return _blank_as_null(F.array_join(matches, separator))

    def remove_matches(*patterns: str) -> Column:
        return _normalize_separators(F.regexp_replace(marked, "|".join(patterns), ","))

    has_marker = F.concat(F.lit(","), remainder).rlike(_MARKER) | remainder.contains(
        "#"
    )
    country = F.when(marked.rlike(f"[ ,]{_COUNTRY}"), "USA")
    return (
        df.withColumn("_marked", F.when(has_marker, remainder))
        .withColumns({"country": country, "_marked": remove_matches(f"[ ,]{_COUNTRY}")})
        .withColumns(
            {
                "care_of": extract_all(_CARE_OF, 1, ", "),
                "po_box": extract_all(_BOX, 1, ", "),
                "unit": extract_all(_UNIT, 0, " "),
                "_marked": remove_matches(_CARE_OF, _BOX, _UNIT),
            }
        )
        .withColumn("postal_code", _extract_or_null(marked, _POSTAL_CODE))
        .withColumn("_rest", F.coalesce(remove_matches(_POSTAL_CODE), remainder))
    )


def _extract_state(df: DataFrame) -> DataFrame:
    """Split ``_rest`` into ``_fields``, street first, and move the trailing state to ``state``."""
    remainder = F.col("_rest")
    fields = F.col("_fields")
    # A PO box address with no house number starts at the city, so prepend an empty street field.
    padding = F.when(
        F.isnotnull("po_box") & ~remainder.rlike(_HOUSE_NUMBER), ","
    ).otherwise("")
    num_fields = F.size(fields)
    last = F.element_at(fields, -1)
    may_be_state = (num_fields > 2) | (
        (num_fields == 2) & ~last.isin(*_AMBIGUOUS_STATE_NAMES)
    )
    state = F.coalesce(
        _extract_or_null(last, _STATE), F.when(may_be_state, _lookup_word(last, STATES))
    )
    return (
        df.withColumn(
            "_fields", F.split(_restore_commas(F.concat(padding, remainder)), ",")
        )
        .withColumn("state", state)
        .withColumn(
            "_fields",
            F.nvl2(F.col("state"), F.slice(fields, 1, num_fields - 1), fields),
        )
    )


def _split_street_and_city(df: DataFrame) -> DataFrame:
    fields = F.col("_fields")
    street_line = F.col("_first")
    city = F.col("city")

    def get_valid_field(index: Column | int, exclude_pattern: str) -> Column:
        field = F.get(fields, index)
        return F.when(
            ~field.isin("", *PLACEHOLDERS) & ~field.rlike(exclude_pattern), field
        )

    last_index = F.size(fields) - 1
    start = F.isnotnull(street_line).cast("int")
    end = last_index + F.isnull(city).cast("int")
    unparsed_fields = F.array_remove(F.slice(fields, start + 1, end - start), "")
    return df.withColumns(
        {
            "_first": get_valid_field(0, _BOX_WORDS),
            "city": F.when(last_index > 0, get_valid_field(last_index, r"\d")),
        }
    ).withColumns(
        {
            "house_number": _extract_or_null(street_line, _HOUSE_NUMBER),
            "street": F.regexp_replace(street_line, _HOUSE_NUMBER, ""),
            "unparsed": _blank_as_null(F.concat_ws(", ", unparsed_fields)),
        }
    )


def _blank_as_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def _extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    return _blank_as_null(F.regexp_extract(text, pattern, group))


def _normalize_separators(text: Column) -> Column:
    """Strip spaces around fields, drop empty fields and collapse repeated spaces."""
    return F.btrim(F.regexp_replace(text, " *+(,)[ ,]*|( ) +", "$1$2"), F.lit(" ,"))


def _restore_commas(text: Column) -> Column:
    """Add commas to ``12 OAK ST ALTON TN`` after the suffix or route number and the city."""
    street_end = rf"{_SUFFIX}(?: {_SUFFIX})*+(?: \d+[A-Z]?\b)?+(?: {_DIRECTION})?+"
    street_pattern = rf"^(?=[^,]*+$)(\d\S* .+? {street_end}) "
    return F.regexp_replace(
        F.regexp_replace(text, street_pattern, "$1,"), ",([^,]+) ([A-Z]{2})$", ",$1,$2"
    )


def _lookup_word(word: Column, mapping: Mapping[str, str]) -> Column:
    entries = ",".join(f"{key}:{value}" for key, value in mapping.items())
    return F.try_element_at(F.str_to_map(F.lit(entries)), word)


def _abbreviate(word: Column, abbreviations: Mapping[str, str]) -> Column:
    return F.coalesce(_lookup_word(word, abbreviations), word)


def _standardize_street(street: Column) -> Column:
    """Abbreviate directions and suffix but not the name: ``NORTH COURT`` becomes ``NORTH CT``."""
    pattern = rf"^(?:({_DIRECTION}) (?!{_SUFFIX}$))?(.+?)(?: ({_SUFFIX})(?: ({_DIRECTION}))?)?$"
    predirectional, name, suffix, postdirectional = (
        _extract_or_null(street, pattern, group) for group in range(1, 5)
    )
    standardized = F.concat_ws(
        " ",
        _abbreviate(predirectional, DIRECTIONS),
        name,
        _abbreviate(suffix, STREET_SUFFIXES),
        _abbreviate(postdirectional, DIRECTIONS),
    )
    long_forms = [
        word
        for word, abbrev in (STREET_SUFFIXES | DIRECTIONS).items()
        if word != abbrev
    ]
    has_long_form = F.arrays_overlap(F.split(street, " "), F.lit(long_forms))
    return F.when(has_long_form, standardized).otherwise(street)


def _standardize_unit(unit: Column) -> Column:
    without_ordinal = F.regexp_replace(unit, _ORDINAL_FLOOR, "FLOOR $1")
    normalized = F.regexp_replace(
        without_ordinal,
        rf"(\b{_build_abbreviation_pattern(UNIT_DESIGNATORS)}) #",
        "$1 ",
    )
    words = F.split(F.regexp_replace(normalized, "# ?", "UNIT "), " ")
    return F.array_join(
        F.transform(words, lambda word: _abbreviate(word, UNIT_DESIGNATORS)), " "
    )
