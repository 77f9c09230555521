"""Test that every job with a SQL equivalent returns the same rows as that statement on edge-case data."""

import pytest

from brinkwatch import statements
from brinkwatch.cli import jobs
from tests.support import assert_same_rows, run_sql_statement

JOBS = jobs()


@pytest.mark.parametrize("name", sorted(JOBS.keys() & statements.names()))
def test_job_matches_sql_statement(spark, odd_dir, name):
    expected = run_sql_statement(odd_dir, name)
    assert expected.num_rows > 0
    assert_same_rows(JOBS[name](spark, odd_dir), expected)
