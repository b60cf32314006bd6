"""Idempotent jobs that write cleaned sale records. Each is safe to rerun after an interruption."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.numbers import decimal_number, money, whole_number
from tallyhouse.housing import cleaning
from tallyhouse.sources.tables import Namespace, TargetTable, conform_to_schema

UNIQUE_SALES = "unique_sales"
REMOVED_DUPLICATES = "removed_duplicates"
FINAL_SALES = "final_sales"
CAST_FAILURES = "typing_losses"


def clean_in_place(namespace: Namespace, table: str) -> DataFrame:
    """Overwrite a staging table with its cleaned records.

    Extra columns are preserved. This is a no-op if the table already has all cleaned columns.
    """
    existing = namespace.read(table)
    if set(existing.columns) >= set(schemas.CLEANED_COLUMNS):
        return existing
    return namespace.save(table, cleaning.clean(existing))


def drop_duplicates(namespace: Namespace, staging: DataFrame) -> DataFrame:
    """Write and return the first record of each sale. Duplicates go to an audit table."""
    ranked = cleaning.rank_duplicates(staging)
    namespace.save_apart(
        ranked,
        F.col("row_num") == 1,
        matching=TargetTable(UNIQUE_SALES, ranked.drop("row_num").columns),
        others=TargetTable(REMOVED_DUPLICATES, ranked.columns),
    )
    return namespace.read(UNIQUE_SALES)


def build_final_table(namespace: Namespace, staging: DataFrame) -> DataFrame:
    """Clean and deduplicate the sales, cast numeric columns, then write and return the table.

    Removed duplicates and cast failure counts are written to audit tables.
    """
    sales = cleaning.select_cleaned_columns(drop_duplicates(namespace, staging))
    namespace.save(CAST_FAILURES, count_cast_failures(sales))
    return namespace.save(
        FINAL_SALES,
        conform_to_schema(
            sales.withColumns(_build_numeric_casts()), schemas.FINAL_SALES
        ),
    )


def count_cast_failures(records: DataFrame) -> DataFrame:
    """Count the non-null values and cast failures in each numeric column."""
    counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("written_values"),
            (F.count(name) - F.count(cast_expr)).alias("lost_values"),
        )
        for name, cast_expr in _build_numeric_casts().items()
    ]
    return records.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def _build_numeric_casts() -> dict[str, Column]:
    parsers = {schemas.LONG: whole_number, schemas.DOUBLE: decimal_number}
    casts = {
        field.name: parsers[field.dataType](F.col(field.name))
        for field in schemas.FINAL_SALES
        if field.dataType in parsers
    }
    return casts | {"saleprice": money(F.col("saleprice"))}
