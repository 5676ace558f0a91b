"""Test that every job with a deterministic result matches its reference SQL query."""

import pytest

from tests.support.statements import STATEMENTS
from tests.support.tables import assert_same_table, run_sql


@pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
def test_job_matches_sql(spark, data_dir, job):
    expected = run_sql(data_dir, STATEMENTS[job])
    assert_same_table(job(spark, data_dir).toArrow(), expected)
