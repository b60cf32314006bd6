"""CLI, run with ``spark-submit tallyhouse/__main__.py JOB ...`` or ``python -m tallyhouse``."""

import argparse
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.exploration import run_exploration
from tallyhouse.plans.sales_cleaning import run_sales_cleaning
from tallyhouse.sources.delimited import LINE_ENDS, CsvFormat
from tallyhouse.sources.ledger import IncrementalLoad
from tallyhouse.sources.loading import DEATHS_FEED, SALES_FEED, VACCINATIONS_FEED
from tallyhouse.sources.tables import Namespace

_FEEDS = {"deaths": DEATHS_FEED, "vaccinations": VACCINATIONS_FEED, "sales": SALES_FEED}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of its result."""
    options = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or _create_spark_session(options.job)
    namespace = Namespace.open(spark, options.namespace, options.location)
    options.run(namespace, options).show(truncate=30)


def _create_spark_session(job_name: str) -> SparkSession:
    builder = SparkSession.builder.appName(f"tallyhouse {job_name}")
    return builder.config("spark.ui.enabled", "false").getOrCreate()


def _run_explore_command(
    namespace: Namespace, options: argparse.Namespace
) -> DataFrame:
    input_dirs = options.deaths, options.vaccinations
    return run_exploration(
        namespace, *input_dirs, options.strict, _build_csv_format(options)
    )


def _run_clean_command(namespace: Namespace, options: argparse.Namespace) -> DataFrame:
    csv_format = _build_csv_format(options)
    return run_sales_cleaning(
        namespace, options.folder, options.dedupe, options.strict, csv_format
    )


def _run_load_command(namespace: Namespace, options: argparse.Namespace) -> DataFrame:
    feed = replace(_FEEDS[options.feed], form=_build_csv_format(options))
    report = IncrementalLoad(
        namespace, feed, options.folder, strict=options.strict
    ).run()
    return report.orderBy(report["failure"].isNull(), "file_name")


def _build_csv_format(options: argparse.Namespace) -> CsvFormat:
    delimiters = options.separator, options.quote, LINE_ENDS[options.line_end]
    return CsvFormat(*delimiters, options.header_lines, options.quoted_line_ends)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--namespace", required=True, help="the database to store tables in"
    )
    common.add_argument("--location", help="its folder, if it has to be created")
    common.add_argument(
        "--strict", action="store_true", help="refuse input with a bad line"
    )
    csv_group = common.add_argument_group("how the files are written")
    csv_group.add_argument("--separator", default=CsvFormat.separator)
    csv_group.add_argument("--quote", default=CsvFormat.quote)
    csv_group.add_argument("--line-end", choices=LINE_ENDS, default="crlf")
    csv_group.add_argument("--header-lines", type=int, default=CsvFormat.header_lines)
    csv_group.add_argument(
        "--quoted-line-ends", action="store_true", help="fields may span lines"
    )

    parser = argparse.ArgumentParser(prog="tallyhouse")
    subparsers = parser.add_subparsers(dest="job", required=True)

    explore = subparsers.add_parser(
        "explore", parents=[common], help="publish the panel dashboard"
    )
    explore.add_argument("deaths", help="the folder of case and death CSV files")
    explore.add_argument("vaccinations", help="the folder of vaccination CSV files")
    explore.set_defaults(run=_run_explore_command)

    clean = subparsers.add_parser(
        "clean", parents=[common], help="clean property sale records"
    )
    clean.add_argument("folder", help="the folder of sale CSV files")
    clean.add_argument(
        "--dedupe", action="store_true", help="keep one record of each sale"
    )
    clean.set_defaults(run=_run_clean_command)

    load = subparsers.add_parser(
        "load", parents=[common], help="load the files not loaded before"
    )
    load.add_argument("feed", choices=_FEEDS)
    load.add_argument("folder", help="the folder of CSV files")
    load.set_defaults(run=_run_load_command)
    return parser
