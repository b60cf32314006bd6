"""Reference DuckDB SQL for the housing jobs.

These queries favor simplicity and use joins and windows that would not scale. The tests compare
the output of the Spark jobs against them.
"""

from tallyhouse.schemas import CLEANED_COLUMNS, STAGING_COLUMNS

_STAGING_COLUMNS_SQL = ", ".join(STAGING_COLUMNS)
_CLEANED_COLUMNS_SQL = ", ".join(CLEANED_COLUMNS)
_SALE_KEY = "parcelid, property_address, saledate, saleprice, legalreference"
_MONTHS = "january|february|march|april|may|june|july|august|september|october|november|december"

_DATE = f"""
    if(regexp_full_match(lower(saledate), '({_MONTHS}) [0-9][0-9]?, [0-9]{{4}}')
       AND saledate NOT LIKE '%0000', try_strptime(saledate, '%B %d, %Y')::DATE, NULL)"""


def _parse_integer_sql(expr: str) -> str:
    return f"if(regexp_full_match({expr}, '[0-9]{{1,12}}'), TRY_CAST({expr} AS BIGINT), NULL)"


def _normalize_text_sql(expr: str) -> str:
    return f"upper(regexp_replace(trim({expr}, ' '), ' +', ' ', 'g'))"


def _normalize_nulls_sql(table: str) -> str:
    return (
        f"(SELECT if(lower(COLUMNS(*)) IN ('', 'null'), NULL, COLUMNS(*)) FROM {table})"
    )


def _apply_cleaning_rules_sql(table: str) -> str:
    """Build a subquery that applies all cleaning rules and adds the five split address columns."""
    return f"""(
        SELECT *, string_split(propertyaddress, ',')[1] AS property_address,
               trim(string_split(propertyaddress, ',')[-1], ' ') AS property_city,
               string_split(owneraddress, ',')[1] AS owner_address,
               string_split(owneraddress, ',')[1:2][-1] AS owner_city,
               string_split(owneraddress, ',')[-1] AS owner_state
        FROM (SELECT * REPLACE ({_DATE} AS saledate, {_VACANCY_FLAG} AS soldasvacant,
                                coalesce(propertyaddress, {_FILL_ADDRESS}) AS propertyaddress)
              FROM {_normalize_nulls_sql(table)}))"""


_PRICE = _parse_integer_sql("regexp_replace(saleprice, '[$, ]', '', 'g')")
_FILL_ADDRESS = (
    "if(parcelid IS NULL, NULL, min(propertyaddress) OVER (PARTITION BY parcelid))"
)
_VACANCY_FLAG = (
    "coalesce(MAP {'y': 'Yes', 'n': 'No'}[lower(soldasvacant)], soldasvacant)"
)

_NORMALIZED_STAGING = _normalize_nulls_sql("housing_staging")
_CLEANED_STAGING = _apply_cleaning_rules_sql("housing_staging")
PRICED_RECORDS = f"(SELECT * REPLACE ({_DATE} AS saledate), {_PRICE} AS price FROM {_NORMALIZED_STAGING})"

NORMALIZED_NULLS = f"SELECT * FROM {_NORMALIZED_STAGING}"

PARCELS_BY_YEAR = f"""
    SELECT year(saledate) AS sale_year, parcelid
    FROM {PRICED_RECORDS} WHERE saledate IS NOT NULL AND parcelid IS NOT NULL"""

PRICES_BY_LAND_USE = f"""
    SELECT landuse, list(price ORDER BY price) AS prices
    FROM {PRICED_RECORDS} WHERE price IS NOT NULL GROUP BY ALL"""

DATE_CONVERSIONS = f"""
    SELECT uniqueid, saledate AS saledate_text, {_DATE} AS saledate,
           saledate IS NOT NULL AND {_DATE} IS NULL AS unparsed
    FROM {_NORMALIZED_STAGING}"""

MISSING_ADDRESSES = f"""
    SELECT * FROM (SELECT {_STAGING_COLUMNS_SQL}, {_FILL_ADDRESS} IS NULL AS still_missing FROM {PRICED_RECORDS})
    WHERE propertyaddress IS NULL"""

FILL_CANDIDATES = f"""
    SELECT gap.uniqueid, parcelid, gap.propertyaddress, donor.uniqueid AS donor_uniqueid,
           parcelid AS donor_parcelid, donor.propertyaddress AS donor_propertyaddress,
           donor.propertyaddress AS filler
    FROM {_NORMALIZED_STAGING} gap JOIN {_NORMALIZED_STAGING} donor USING (parcelid)
    WHERE gap.propertyaddress IS NULL AND gap.uniqueid <> donor.uniqueid"""

FILLED_ADDRESSES = f"""
    SELECT uniqueid, parcelid, coalesce(propertyaddress, donated) AS propertyaddress,
           propertyaddress IS NULL AND donated IS NOT NULL AS filled
    FROM (SELECT *, {_FILL_ADDRESS} AS donated FROM {_NORMALIZED_STAGING})"""

PROPERTY_ADDRESS_PARTS = f"""
    SELECT uniqueid, propertyaddress, property_address, property_city FROM {_CLEANED_STAGING}"""

OWNER_ADDRESS_PARTS = f"""
    SELECT uniqueid, owneraddress, owner_address, owner_city, owner_state FROM {_CLEANED_STAGING}"""

RECODED_FLAGS = f"SELECT uniqueid, soldasvacant, {_VACANCY_FLAG} AS soldasvacant_new FROM {_NORMALIZED_STAGING}"

REMAINING_FLAGS = f"SELECT DISTINCT soldasvacant FROM {_CLEANED_STAGING}"

CLEANED_RECORDS = f"SELECT {_CLEANED_COLUMNS_SQL} FROM {_CLEANED_STAGING}"

_RECORD_ORDER = ", ".join(f"{name} NULLS FIRST" for name in STAGING_COLUMNS)
_ROW_NUM = f"row_number() OVER (PARTITION BY {_SALE_KEY} ORDER BY {_RECORD_ORDER})"

FIND_DUPLICATES = (
    f"SELECT *, {_ROW_NUM} AS row_num FROM {_CLEANED_STAGING} QUALIFY row_num > 1"
)

DROP_DUPLICATES = f"SELECT * FROM {_CLEANED_STAGING} QUALIFY {_ROW_NUM} = 1"

_NUMERIC_EXPRESSIONS = {
    "saleprice": _PRICE,
    "acreage": r"if(regexp_full_match(acreage, '\d+(\.\d+)?'), TRY_CAST(acreage AS DOUBLE), NULL)",
    **{
        name: _parse_integer_sql(name)
        for name in STAGING_COLUMNS[STAGING_COLUMNS.index("landvalue") :]
    },
}

FINAL_TABLE = f"""
    SELECT * REPLACE ({", ".join(f"{cast_expr} AS {name}" for name, cast_expr in _NUMERIC_EXPRESSIONS.items())})
    FROM (SELECT {_CLEANED_COLUMNS_SQL} FROM ({DROP_DUPLICATES}))"""

CAST_FAILURES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count({name}) AS written_values,
               count({name}) FILTER ({cast_expr} IS NULL) AS lost_values
        FROM {_NORMALIZED_STAGING}"""
    for name, cast_expr in _NUMERIC_EXPRESSIONS.items()
)

_LATEST_CHANGES = """(
    SELECT * FROM housing_changes WHERE lower(uniqueid) NOT IN ('', 'null')
    QUALIFY row_number() OVER (PARTITION BY uniqueid ORDER BY changed_at DESC, change_id DESC) = 1)
"""

_MERGED_STAGING = f"""(
    SELECT {_STAGING_COLUMNS_SQL} FROM housing_staging ANTI JOIN {_LATEST_CHANGES} USING (uniqueid)
    UNION ALL SELECT {_STAGING_COLUMNS_SQL} FROM {_LATEST_CHANGES} WHERE change_kind <> 'delete')"""

MERGE_CHANGES = (
    f"SELECT {_CLEANED_COLUMNS_SQL} FROM {_apply_cleaning_rules_sql(_MERGED_STAGING)}"
)

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) - count(raw) AS null_count,
               count(raw) - count(value) AS token_count, count(value) AS value_count,
               count(DISTINCT value) AS distinct_count, max(length(value))::INTEGER AS max_length,
               min(value) AS min_value, max(value) AS max_value
        FROM (SELECT {name} AS raw, if(lower(raw) IN ('', 'null'), NULL, raw) AS value
              FROM housing_staging)""" for name in STAGING_COLUMNS
)

STEP_AUDIT = f"""
    SELECT (SELECT count(*) FROM housing_staging) AS input_rows,
           (SELECT count(*) FROM housing_staging
            WHERE list_has_any([lower(value) FOR value IN [{_STAGING_COLUMNS_SQL}]], ['', 'null']))
               AS nulled_rows,
           (SELECT count(*) FROM ({DATE_CONVERSIONS}) WHERE unparsed) AS unparsed_dates,
           (SELECT count(*) FROM ({FILLED_ADDRESSES}) WHERE filled) AS filled_addresses,
           (SELECT count(*) FROM {_CLEANED_STAGING} WHERE propertyaddress IS NULL) AS missing_addresses,
           (SELECT count(*) FROM ({RECODED_FLAGS}) WHERE soldasvacant <> soldasvacant_new)
               AS recoded_flags,
           (SELECT count(*) FROM ({FIND_DUPLICATES})) AS duplicate_rows"""

_VALIDATION_RULES = {
    "missing_id": "uniqueid IS NULL",
    "repeated_id": f"uniqueid IN (SELECT uniqueid FROM {_NORMALIZED_STAGING} GROUP BY 1 HAVING count(*) > 1)",
    "missing_parcel": "parcelid IS NULL",
    "bad_date": f"saledate IS NOT NULL AND {_DATE} IS NULL",
    "bad_price": f"saleprice IS NOT NULL AND {_PRICE} IS NULL",
    "bad_flag": "lower(soldasvacant) NOT IN ('y', 'n', 'yes', 'no')",
    "too_long": " OR ".join(f"length({name}) > 255" for name in STAGING_COLUMNS),
}

RULE_VIOLATIONS = " UNION ALL ".join(
    f"SELECT uniqueid, parcelid, '{name}' AS rule_name FROM {_NORMALIZED_STAGING} WHERE {is_violated}"
    for name, is_violated in _VALIDATION_RULES.items()
)

ADDRESS_CONFLICTS = f"""
    WITH uses AS (SELECT parcelid, propertyaddress, count(*) AS size FROM {_NORMALIZED_STAGING} GROUP BY ALL)
    SELECT parcelid, gaps.size AS missing_rows, count(*) AS address_count,
           min(known.propertyaddress) AS chosen_address,
           first(known.propertyaddress ORDER BY known.size DESC, known.propertyaddress)
               AS commonest_address,
           max(known.size) AS commonest_rows
    FROM uses gaps JOIN uses known USING (parcelid)
    WHERE gaps.propertyaddress IS NULL AND known.propertyaddress IS NOT NULL
    GROUP BY 1, 2 HAVING count(*) >= 2"""

SALES_BY_PARCEL = f"""
    SELECT parcelid,
           string_agg(uniqueid || '=' || saleprice, ', ' ORDER BY uniqueid, saleprice) AS sales
    FROM {_NORMALIZED_STAGING} GROUP BY ALL"""

CITY_PRICES = f"""
    SELECT city, year(saledate)::INTEGER AS sale_year, count(*) AS sale_count,
           sum(price)::BIGINT AS total_price, median(price::DOUBLE) AS median_price
    FROM (SELECT DISTINCT parcelid, legalreference, saledate, {_PRICE} AS price,
                 if(propertyaddress LIKE '%,%', nullif(upper(property_city), ''), NULL) AS city
          FROM {_CLEANED_STAGING})
    WHERE saledate IS NOT NULL AND price > 0 GROUP BY ALL"""

PRICE_OUTLIERS = f"""
    SELECT *, if(price > median_price, 'high', 'low') AS direction
    FROM (SELECT uniqueid, landuse, year(saledate)::INTEGER AS sale_year, price,
                 median(price::DOUBLE) OVER (PARTITION BY landuse, sale_year) AS median_price
          FROM {PRICED_RECORDS} WHERE saledate IS NOT NULL AND price IS NOT NULL)
    WHERE price > 5 * median_price OR 5 * price < median_price"""


def build_repeat_sales_sql(min_price: int) -> str:
    """Build a query pairing consecutive sales of a parcel, ignoring those below ``min_price``."""
    return f"""
        SELECT *, lag(saledate) OVER history AS previous_date,
               lag(price) OVER history AS previous_price,
               (saledate - previous_date)::INTEGER AS days_held,
               100.0::DOUBLE * (price - previous_price) / previous_price AS change_percentage
        FROM (SELECT parcelid, saledate, max(price) AS price FROM {PRICED_RECORDS}
              WHERE parcelid IS NOT NULL AND saledate IS NOT NULL AND price >= {min_price}
              GROUP BY ALL)
        WINDOW history AS (PARTITION BY parcelid ORDER BY saledate)
        QUALIFY previous_date IS NOT NULL"""


REPEAT_SALES = build_repeat_sales_sql(1)

DEED_PRICES = f"""
    SELECT legalreference, parcelid, count(*) OVER deed AS parcel_count,
           max(price) OVER deed AS deed_price,
           deed_price * if(min(coalesce(weight, 0)) OVER deed > 0,
                           weight / sum(weight) OVER deed, 1 / parcel_count) AS allocated_price
    FROM (SELECT legalreference, parcelid, max(price) AS price,
                 max({_parse_integer_sql("totalvalue")}) AS weight
          FROM {PRICED_RECORDS} WHERE legalreference IS NOT NULL AND parcelid IS NOT NULL
          GROUP BY ALL)
    WINDOW deed AS (PARTITION BY legalreference) QUALIFY parcel_count > 1"""

OWNER_HOLDINGS = f"""
    SELECT {_normalize_text_sql("ownername")} AS owner, count(*) AS parcel_count,
           coalesce(sum({_parse_integer_sql("totalvalue")}), 0)::BIGINT AS assessed_value,
           max(saledate) AS last_purchase
    FROM (SELECT * FROM {PRICED_RECORDS} WHERE parcelid IS NOT NULL AND saledate IS NOT NULL
          QUALIFY row_number() OVER (
              PARTITION BY parcelid ORDER BY saledate DESC, uniqueid NULLS LAST,
                                             ownername NULLS LAST, totalvalue NULLS LAST) = 1)
    GROUP BY 1"""


def _connected_components_sql(nodes: str, edges: str, columns: str) -> str:
    """Build a connected components query over edges with endpoints ``a`` and ``b``.

    The ``head`` column holds the smallest node reachable from each ``node``.
    """
    return f"""
        WITH RECURSIVE nodes AS MATERIALIZED ({nodes}), links AS MATERIALIZED ({edges}),
        reach AS (SELECT node, node AS other FROM nodes
                  UNION SELECT node, b FROM reach JOIN links ON a = other)
        SELECT {columns}
        FROM (SELECT *, count(*) OVER (PARTITION BY head) AS size
              FROM (SELECT node, min(other) AS head FROM reach GROUP BY node))"""


PARCEL_GROUPS = _connected_components_sql(
    f"SELECT DISTINCT parcelid AS node FROM {_NORMALIZED_STAGING} WHERE parcelid IS NOT NULL",
    f"""SELECT DISTINCT x.parcelid AS a, y.parcelid AS b
        FROM {_NORMALIZED_STAGING} x JOIN {_NORMALIZED_STAGING} y USING (legalreference) WHERE a <> b""",
    "node AS parcelid, head AS group_id, size AS group_size",
)

DUPLICATE_CLUSTERS = _connected_components_sql(
    f"SELECT DISTINCT uniqueid AS node FROM {_NORMALIZED_STAGING} WHERE uniqueid IS NOT NULL",
    " UNION ".join(
        f"""SELECT x.uniqueid AS a, y.uniqueid AS b
            FROM {PRICED_RECORDS} x JOIN {PRICED_RECORDS} y USING ({join_keys}) WHERE a <> b"""
        for join_keys in ("parcelid, legalreference", "parcelid, saledate, price")
    ),
    "node AS uniqueid, head AS cluster_id, size AS cluster_size",
)

_OWNER_VARIANTS = f"""(
    SELECT DISTINCT [{_normalize_text_sql("ownername")}, {_normalize_text_sql("owneraddress")}] AS node, parcelid
    FROM {_NORMALIZED_STAGING} WHERE ownername IS NOT NULL AND owneraddress IS NOT NULL)"""

# DuckDB's levenshtein counts bytes, so check for an edit distance of 1 manually on code points.
OWNER_CLUSTERS = _connected_components_sql(
    f"SELECT DISTINCT node FROM {_OWNER_VARIANTS}",
    f"""SELECT x.node AS a, y.node AS b
        FROM {_OWNER_VARIANTS} x JOIN {_OWNER_VARIANTS} y ON x.parcelid = y.parcelid AND x.node[1] = y.node[1]
        UNION
        SELECT a, b
        FROM (SELECT x.node AS a, y.node AS b, a[1] AS s, b[1] AS t,
                     unnest(range(greatest(length(s), length(t)))) AS i
              FROM nodes x JOIN nodes y ON x.node[2] = y.node[2] AND x.node <> y.node)
        WHERE left(s, i) = left(t, i)
          AND (substr(s, i + 2) IN (substr(t, i + 2), substr(t, i + 1))
               OR substr(s, i + 1) = substr(t, i + 2))""",
    """node[1] AS owner, node[2] AS address, head[1] AS cluster_owner, head[2] AS cluster_address,
       size AS cluster_size""",
)
