"""DuckDB reference queries used to test the table and validation jobs."""

from pyspark.sql.types import StructType

from tallyhouse import schemas

_FIELD = '("([^"]|"")*"|[^",]*)'

_TYPES = {
    schemas.TEXT: ("VARCHAR", "(?s).+"),
    schemas.LONG: ("BIGINT", r"-?\d{1,18}"),
    schemas.DOUBLE: ("DOUBLE", r"-?\d+(\.\d+)?([eE][-+]?\d+)?"),
    schemas.TIMESTAMP: (
        "TIMESTAMP",
        r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?",
    ),
}


def validated_lines(table: str, schema: StructType, allow_ragged: bool = False) -> str:
    """Build a subquery that parses and validates CSV data lines, adding ``reason`` and ``field_no``."""
    value_exprs, invalid_value_cases = [], []
    for field_no, column in enumerate(schema, start=1):
        sql_type, pattern = _TYPES[column.dataType]
        raw = f"fields[{field_no}]"
        parsed = f"if(regexp_full_match({raw}, '{pattern}'), TRY_CAST({raw} AS {sql_type}), NULL)"
        value_exprs.append(f"{parsed} AS {column.name}")
        invalid_value_cases.append(
            f"WHEN {raw} <> '' AND {column.name} IS NULL THEN {field_no}"
        )
    field_count_mismatch = "false" if allow_ragged else f"len(fields) <> {len(schema)}"
    return f"""(
        SELECT *, CASE WHEN NOT is_well_quoted THEN 'quoting' WHEN {field_count_mismatch} THEN 'field_count'
                       WHEN misfit IS NOT NULL THEN 'value' END AS reason,
               if(reason = 'value', misfit, NULL) AS field_no
        FROM (SELECT *, CASE {" ".join(invalid_value_cases)} END AS misfit
              FROM (SELECT *, {", ".join(value_exprs)}
                    FROM (SELECT *,
                                 regexp_full_match(line_text, '{_FIELD}(,{_FIELD})*')
                                     AS is_well_quoted,
                                 [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
                                  FOR field IN regexp_extract_all(line_text || ',', '{_FIELD},', 1)]
                                     AS fields
                          FROM {table} WHERE line_no <> 1 AND line_text <> ''))))"""


_FEEDS = {
    "deaths_csv": (schemas.DAILY_DEATHS, False),
    "vaccinations_csv": (schemas.DAILY_VACCINATIONS, False),
    "housing_csv": (schemas.HOUSING_STAGING, True),
}

REJECTED_LINES = " UNION ALL ".join(
    f"""SELECT '{table}' AS feed, file_name, line_no, reason, field_no
        FROM {validated_lines(table, *feed_config)} WHERE reason IS NOT NULL"""
    for table, feed_config in _FEEDS.items()
)

DAILY_MEASURES = """
    SELECT location, date::DATE AS day, 'new_cases' AS measure, new_cases::DOUBLE AS amount
    FROM daily_deaths
    UNION ALL
    SELECT location, date::DATE, 'new_vaccinations', new_vaccinations::DOUBLE
    FROM daily_vaccinations"""
