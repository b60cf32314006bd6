"""End-to-end tests for the jobs and their CLI."""

import pytest

from tallyhouse import cli, schemas
from tallyhouse.housing import duckdb_sql as housing_sql
from tallyhouse.housing.tables import clean_in_place
from tallyhouse.panel import duckdb_sql as panel_sql
from tallyhouse.panel.coverage import COVERAGE_SNAPSHOT
from tallyhouse.plans import exploration, sales_cleaning
from tallyhouse.sources.duckdb_sql import validated_lines
from tallyhouse.sources.tables import Namespace
from tests.support import (
    assert_matches_sql,
    stop_at,
    collect_tuples,
    write_table_as_files,
)


def valid_rows_sql(table, schema, allow_ragged=False):
    lines_sql = validated_lines(table, schema, allow_ragged)
    return f"MATERIALIZED (SELECT {', '.join(schema.names)} FROM {lines_sql} WHERE reason IS NULL)"


def test_exploration_job_recovers_after_crash(spark, namespace, odd_dir, tmp_path):
    source_tables = ["deaths_csv", "vaccinations_csv"]
    input_dirs = [
        write_table_as_files(odd_dir, table, tmp_path / table)
        for table in source_tables
    ]
    with stop_at(Namespace, "adopt", call=4):
        exploration.run_exploration(namespace, *input_dirs)
    dashboard_df = exploration.run_exploration(namespace, *input_dirs)

    input_ctes = f"""WITH daily_deaths AS {valid_rows_sql("deaths_csv", schemas.DAILY_DEATHS)},
        daily_vaccinations AS {valid_rows_sql("vaccinations_csv", schemas.DAILY_VACCINATIONS)}"""
    row_counts_df = (
        dashboard_df.groupBy("view_name").count().toDF("view_name", "row_count")
    )
    for df, sql in [
        (row_counts_df, panel_sql.VIEW_SIZES),
        (namespace.read(exploration.INFECTION_RANK), panel_sql.INFECTION_RANK),
        (namespace.read(exploration.DOSE_COVERAGE), panel_sql.DOSE_COVERAGE),
        (spark.table(COVERAGE_SNAPSHOT), panel_sql.FULL_COVERAGE),
    ]:
        assert_matches_sql(df, odd_dir, f"{input_ctes} {sql}")


def test_sales_cleaning_job_recovers_after_crash(namespace, odd_dir, tmp_path):
    input_dir = write_table_as_files(odd_dir, "housing_csv", tmp_path / "sales")
    with stop_at(Namespace, "save", call=2):
        sales_cleaning.run_sales_cleaning(namespace, input_dir)
    sales_cleaning.run_sales_cleaning(namespace, input_dir)

    input_cte = f"WITH housing_staging AS {valid_rows_sql('housing_csv', schemas.HOUSING_STAGING, True)}"
    for table, sql in {
        sales_cleaning.CLEANED_SALES: housing_sql.CLEANED_RECORDS,
        sales_cleaning.MISSING_ADDRESSES: housing_sql.MISSING_ADDRESSES,
        sales_cleaning.REMAINING_FLAGS: housing_sql.REMAINING_FLAGS,
        sales_cleaning.DUPLICATES: housing_sql.FIND_DUPLICATES,
    }.items():
        assert_matches_sql(namespace.read(table), odd_dir, f"{input_cte} {sql}")


def test_custom_csv_format_loads_incrementally_and_cleans_idempotently(
    namespace, tmp_path, capsys
):
    # The sale record is synthetic, and the second file is deliberately truncated.
    (tmp_path / "a.csv").write_bytes(b"1;A;HOUSE;'1 OAK; ST, ALTON'\n")
    (tmp_path / "b.csv").write_bytes(b"2;B\n3;'cut\n")
    format_args = [
        "--separator",
        ";",
        "--quote",
        "'",
        "--line-end",
        "lf",
        "--header-lines",
        "0",
    ]
    cli.main(
        [
            "load",
            "sales",
            str(tmp_path),
            "--namespace",
            namespace.name,
            "--strict",
            *format_args,
        ]
    )
    assert "quoting" in capsys.readouterr().out
    for _ in range(2):
        cleaned_df = clean_in_place(namespace, "housing_staging")
        assert collect_tuples(cleaned_df, "file_name", "property_address") == [
            ("a.csv", "1 OAK; ST")
        ]
