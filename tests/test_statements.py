"""Every job with a reference SQL query matches that query's result in DuckDB."""

import pytest

from lendspark.operators.screening import compute_associations
from lendspark.plans import inputs
from lendspark.plans.catalog import JOBS
from lendspark.plans.sql import list_sql_jobs
from tests.support import AS_IF_HUGE, assert_matches_sql, settings


@pytest.mark.parametrize("job", list_sql_jobs())
def test_job_matches_sql_on_sample_data(spark, small_dir, job):
    assert_matches_sql(JOBS[job](spark, small_dir), job, small_dir)


@pytest.mark.parametrize("job", list_sql_jobs())
def test_job_matches_sql_on_edge_cases_with_large_groups_split(spark, odd_dir, job):
    with settings(spark, AS_IF_HUGE):
        assert_matches_sql(JOBS[job](spark, odd_dir), job, odd_dir)


def test_associations_aggregate_across_arrow_batches_and_partitions(spark, odd_dir):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        result = compute_associations(inputs.load_loans(spark, odd_dir).repartition(3))
        assert_matches_sql(result, "feature_associations", odd_dir)
