"""End-to-end cleaning pipeline, from a folder of property sale CSV files to the cleaned table."""

from dataclasses import replace

from pyspark.sql import DataFrame

from tallyhouse.housing import cleaning, quality
from tallyhouse.sources.delimited import CsvFormat
from tallyhouse.sources.folders import materialize, temporary_results
from tallyhouse.sources.loading import SALES_FEED, load_folder
from tallyhouse.sources.tables import Namespace

CLEANED_SALES = "cleaned_sales"
MISSING_ADDRESSES = "missing_addresses"
REMAINING_FLAGS = "remaining_flags"
DUPLICATES = "duplicates"


def run_sales_cleaning(
    namespace: Namespace,
    folder: str,
    dedupe: bool = False,
    strict: bool = False,
    csv_format: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Load the files into staging, save the cleaned table and read it back.

    Three data quality tables are also saved for manual review: records missing an address before
    and after imputation, the distinct vacancy flags, and duplicates. Duplicates stay in the cleaned
    table unless ``dedupe`` is set. With ``strict``, a malformed line or date fails the job. Every
    step overwrites its previous output, so the job is safe to rerun after a failure.
    """
    staging_df = load_folder(
        namespace, replace(SALES_FEED, form=csv_format), folder, strict
    )
    with temporary_results(namespace.spark):
        lookup_df = materialize(cleaning.build_address_lookup(staging_df))
        cleaned_df = cleaning.clean(
            staging_df, dedupe, strict_dates=strict, donors=lookup_df
        )
        namespace.save(
            MISSING_ADDRESSES, quality.find_missing_addresses(staging_df, lookup_df)
        )
        namespace.save(REMAINING_FLAGS, quality.get_distinct_vacancy_flags(staging_df))
        namespace.save(DUPLICATES, cleaning.find_duplicates(staging_df, lookup_df))
        return namespace.save(CLEANED_SALES, cleaned_df)
