"""Check that every job with an exact result matches its reference SQL run in DuckDB."""

import pytest

from tests.support.compare import assert_results_equal, run_sql
from tests.support.statements import JOBS_WITH_SQL, get_reference_sql

parametrize_jobs = pytest.mark.parametrize(
    "job", JOBS_WITH_SQL, ids=lambda job: job.__name__
)


def assert_job_matches_sql(spark, job, source):
    expected = run_sql(source, get_reference_sql(job))
    assert expected.num_rows, "the input does not exercise this job"
    assert_results_equal(job(spark, source), expected)


@parametrize_jobs
def test_matches_sql_on_sample_tables(spark, sample, job):
    assert_job_matches_sql(spark, job, sample)


@parametrize_jobs
@pytest.mark.usefixtures("as_if_large", "many_partitions")
def test_matches_sql_on_edge_case_tables_with_hot_keys(spark, awkward, job):
    assert_job_matches_sql(spark, job, awkward)
