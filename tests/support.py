"""Helpers for building small tables and comparing results."""

import io
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.operators.skew import HOT_KEY_ROWS_SETTING
from tallyhouse.sources.datasets import TABLE_SCHEMAS

# Exercise large-scale code paths with small inputs: disable automatic broadcast joins, lower the
# hot-key threshold, and prevent shuffle partitions from being coalesced.
LARGE_SCALE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
    HOT_KEY_ROWS_SETTING: "5",
}

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at(owner: type, method: str, call: int = 1) -> Iterator[None]:
    """Inject a crash just before the ``call``-th call to a method and assert that the block raises."""
    original, calls = getattr(owner, method), []

    def crash_on_nth_call(*args: object, **kwargs: object) -> object:
        calls.append(args)
        if len(calls) == call:
            raise SimulatedCrash("stopped on purpose")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(owner, method, crash_on_nth_call)
        yield


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def write_lines(path: Path, *lines: str) -> None:
    """Write a file with CRLF line endings."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\r\n" for line in lines).encode())


def write_table_as_files(data_dir: str, table: str, folder: Path) -> str:
    """Rebuild CSV files from a table of lines, writing one part per hex-encoded file name."""
    query = (
        f"SELECT file_name, list(line_text ORDER BY line_no) FROM {table} GROUP BY 1"
    )
    folder.mkdir()
    for name, lines in fetch_sql_rows(data_dir, query):
        write_lines(
            folder / f"file={name.encode().hex().upper()}/line=1/part.csv", *lines
        )
    return str(folder)


def create_arrow_table(schema: StructType, records: Iterable[dict]) -> pa.Table:
    """Create an Arrow table from records, filling missing fields with null."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, records: Iterable
) -> DataFrame:
    """Create a DataFrame from dicts keyed by column name or tuples in schema order."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row))
        for row in records
    ]
    return spark.createDataFrame(create_arrow_table(schema, row_dicts), schema)


def write_data_folder(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every input table to ``folder`` as Parquet, leaving unspecified tables empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on ``data_dir`` and return its (column, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem in sql:
                connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(duckdb_type), str(duckdb_type))
            for duckdb_type in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query on ``data_dir`` and return its rows."""
    return run_sql(data_dir, sql)[1]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in DataFrame order, selecting only ``columns`` if given."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_column(df: DataFrame, column: str) -> list:
    """Collect the values of one column in row order."""
    return [row[column] for row in df.collect()]


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual_rows, expected_rows = (
        sorted(
            collect_tuples(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        is_equal = len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        )
        assert is_equal, f"{actual_row} instead of {expected_row}"


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame's column names, types and rows match the DuckDB query result."""
    expected_dtypes, expected_rows = run_sql(data_dir, sql)
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"{actual_df.dtypes} instead of {expected_dtypes}"
    assert_rows_equal(actual_df, expected_rows)


def _is_close(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return value == other


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]
