"""Check that jobs with exact results match the schema and rows of their DuckDB reference queries."""

import pytest

from tallyhouse.housing import duckdb_sql as housing_sql
from tallyhouse.panel import duckdb_sql as panel_sql
from tallyhouse.streaming import duckdb_sql as streaming_sql
from tallyhouse.streaming import queries as streaming
from tests.support import assert_matches_sql

STREAMING_QUERY_SQL = {
    streaming.weekly_totals: streaming_sql.WEEKLY_TOTALS,
    streaming.full_coverage: panel_sql.FULL_COVERAGE,
    streaming.rolling_doses: streaming_sql.ROLLING_DOSES,
    streaming.latest_revisions: streaming_sql.LATEST_REVISIONS,
    streaming.cleaned_sales: housing_sql.CLEANED_RECORDS,
}


def job_name(job):
    return f"{job.__module__.split('.')[1]}.{job.__name__}"


@pytest.mark.parametrize("job", STREAMING_QUERY_SQL, ids=job_name)
def test_streaming_query_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), data_dir, STREAMING_QUERY_SQL[job])
