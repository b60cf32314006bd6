"""Column helpers for operators that accept DataFrames with arbitrary extra columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def text_or_empty(column: str) -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def utf8(column: str) -> Column:
    """Return the column's text as UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def document_key(id_column: str, text_column: str) -> Column:
    """Build a composite key that identifies a document even if its id is null or duplicated.

    The key sorts by id, nulls first. Unlike the id alone, the struct is a null-safe join key.
    """
    checksum = F.xxhash64(text_or_empty(text_column))
    return F.struct(F.col(id_column).alias("id"), checksum.alias("checksum"))
