"""Generic cleaning steps: null normalization, group-wise imputation, deduplication, reshaping."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyhouse.functions.dates import spelled_date
from tallyhouse.functions.text import null_if_one_of
from tallyhouse.operators.skew import lookup_join

# Placeholders that source files use for missing values.
NULL_TOKENS = ("", "null")


def text_columns(rows: DataFrame) -> list[str]:
    """Return the names of the string columns in schema order."""
    return [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]


def normalize_nulls(
    rows: DataFrame,
    tokens: Sequence[str] = NULL_TOKENS,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Replace ``tokens`` with null, ignoring case. Applies to all string columns by default."""
    target_columns = text_columns(rows) if columns is None else columns
    return rows.withColumns(
        {name: null_if_one_of(name, tokens) for name in target_columns}
    )


def standardize_dates(
    rows: DataFrame,
    column: str,
    strict: bool = False,
    parse: Callable[[Column], Column] = spelled_date,
) -> DataFrame:
    """Convert a string column to dates. The default parser expects values like ``May 7, 2015``.

    Unparseable values become null. With ``strict`` they raise an error instead. The whole column
    is validated eagerly, since any query that does not read it would skip a lazy check.
    """
    raw_date = F.col(column)
    if strict and (
        invalid_row := rows.filter(raw_date.isNotNull() & parse(raw_date).isNull())
        .select(raw_date)
        .first()
    ):
        raise ValueError(f"Cannot convert {column} to a date: {invalid_row[0]!r}")
    return rows.withColumn(column, parse(raw_date))


def find_fill_values(rows: DataFrame, key: str, column: str) -> DataFrame:
    """Return the column's minimum as ``donated`` for each non-null key with fillable nulls."""
    has_nulls = F.bool_or(F.col(column).isNull()).alias("has_gap")
    group_stats = (
        rows.dropna(subset=key)
        .groupBy(key)
        .agg(F.min(column).alias("donated"), has_nulls)
    )
    return group_stats.filter(F.col("has_gap") & F.col("donated").isNotNull()).drop(
        "has_gap"
    )


def missing_rows_with_fill_values(
    rows: DataFrame, key: str, column: str, fill_values: DataFrame | None = None
) -> DataFrame:
    """Return the rows where the column is null, with their key's minimum value as ``donated``."""
    fill_values = (
        find_fill_values(rows, key, column) if fill_values is None else fill_values
    )
    missing_df = rows.filter(F.col(column).isNull())
    return lookup_join(missing_df, fill_values, [key]).select(*rows.columns, "donated")


def fill_from_group(
    rows: DataFrame,
    key: str,
    column: str,
    flag_column: str | None = None,
    fill_values: DataFrame | None = None,
) -> DataFrame:
    """Fill nulls in a column with the minimum value among rows with the same non-null key.

    Only rows with a null are joined to their key's fill value; complete rows are never shuffled.
    ``flag_column`` names an optional boolean column that marks the filled rows. Jobs that fill more
    than once can materialize :func:`find_fill_values` and pass the result as ``fill_values``.
    """
    missing_df = missing_rows_with_fill_values(rows, key, column, fill_values)
    combined_df = rows.filter(F.col(column).isNotNull()).unionByName(
        missing_df, allowMissingColumns=True
    )
    filled_df = combined_df.withColumn(column, F.coalesce(column, "donated"))
    if flag_column:
        filled_df = filled_df.withColumn(flag_column, F.col("donated").isNotNull())
    return filled_df.drop("donated")


def first_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row when sorted by all columns, nulls first.

    Unlike ``dropDuplicates``, the result is deterministic. Unlike a window function, it allows
    partial aggregation before the shuffle.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    first_df = rows.groupBy(*keys).agg(F.min(F.struct(*value_columns)).alias("_first"))
    return first_df.select(*keys, "_first.*").select(*rows.columns)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the latest row according to ``version_columns``."""
    value_columns = [
        name for name in rows.columns if name not in (*keys, *version_columns)
    ]
    latest_df = rows.groupBy(*keys).agg(
        F.max(F.struct(*version_columns, *value_columns)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*rows.columns)


def nulls_last(column: str) -> Column:
    """Return a nulls-last sort key for use inside ``min``, which otherwise ranks nulls first."""
    return F.struct(
        F.col(column).isNull().alias("missing"), F.col(column).alias("value")
    )


def reshape(
    rows: DataFrame, drop: Sequence[str], move_after: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Drop and reorder columns. ``move_after`` maps a column to those placed right after it."""
    dropped_or_moved = {
        *drop,
        *(name for names in move_after.values() for name in names),
    }
    fixed_columns = [name for name in rows.columns if name not in dropped_or_moved]
    if invalid_targets := set(move_after) - set(fixed_columns):
        raise ValueError(
            f"Cannot move columns after {sorted(invalid_targets)}, which do not stay in place."
        )
    return rows.select(
        [
            name
            for column in fixed_columns
            for name in (column, *move_after.get(column, ()))
        ]
    )
