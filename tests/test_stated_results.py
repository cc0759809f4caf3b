"""Test that every job with a reference SQL query returns exactly the same result."""

from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from meterspark import catalog
from tests.support import assert_same_rows, get_physical_plan, run_reference_sql

JOBS = catalog.get_jobs()
JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if name in catalog.get_sql_files()]
# Physical plan nodes that compare every pair of rows or run row-at-a-time Python UDFs.
FORBIDDEN_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
# Data directory fixture and broadcast threshold for each scenario. Disabling broadcasts forces
# every join to use the strategy it would use on very large tables.
SCENARIOS = {
    "sample": ("sample_dir", "10m"),
    "odd": ("odd_dir", "10m"),
    "odd_without_broadcasts": ("odd_dir", "-1"),
    "empty": ("empty_dir", "10m"),
}


def assert_no_forbidden_nodes(df):
    plan = get_physical_plan(df)
    assert not [node for node in FORBIDDEN_PLAN_NODES if node in plan]


def checked_write(writer, *arguments, write=DataFrameWriter.parquet):
    """Check the physical plan before writing, since most of a job's work happens in its writes."""
    assert_no_forbidden_nodes(writer._df)
    write(writer, *arguments)


@pytest.fixture(scope="module", params=SCENARIOS)
def runs(request, spark):
    """Yield the data directory and futures for selected jobs, run concurrently to hide latency."""
    fixture_name, threshold = SCENARIOS[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(name):
        result_df = JOBS[name](session, data_dir)
        assert_no_forbidden_nodes(result_df)
        return result_df.toArrow()

    pool = ThreadPoolExecutor(4)
    job_names = [case["name"] for case in cases if case["runs"] == request.param]
    with patch.object(DataFrameWriter, "parquet", checked_write):
        yield data_dir, {name: pool.submit(run_job, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(runs, name):
    data_dir, futures = runs
    assert_same_rows(futures.pop(name).result(), run_reference_sql(name, data_dir))
