"""Tests for invariants shared by all jobs."""

import re

import pytest

from firmlake.jobs import JOBS
from firmlake.sql import load_statement, list_statement_names
from tests.support.compare import assert_same_as_sql, executed_plan

JOBS_WITH_SQL = [name for name in JOBS if name in list_statement_names()]

# Expected row counts for jobs that produce output even when their input is empty.
ROWS_FOR_EMPTY_INPUT = {
    "gated_fact_refresh": 1,
    "fact_row_reconciliation": 1,
    "join_coverage": 5,
    "fact_column_profile": 34,
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_its_sql_without_cross_joins_or_row_udfs(spark, lake, name):
    result_df = JOBS[name](spark, lake)
    assert assert_same_as_sql(result_df, lake, load_statement(name)) > 0
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", executed_plan(result_df)
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_accepts_empty_tables(spark, empty_lake, name):
    rows = JOBS[name](spark, empty_lake).collect()
    assert len(rows) == ROWS_FOR_EMPTY_INPUT.get(name, 0)
    assert not any(value for row in rows for value in row if not isinstance(value, str))


@pytest.mark.parametrize(
    "name",
    [
        "landing_inventory",
        "release_landing_lag",
        "month_end_active_stock",
        "stream_daily_update_counts",
    ],
)
def test_dates_are_independent_of_session_config(spark, odd_lake, configure, name):
    configure(
        {
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.ansi.enabled": "false",
        }
    )
    assert_same_as_sql(JOBS[name](spark, odd_lake), odd_lake, load_statement(name))
