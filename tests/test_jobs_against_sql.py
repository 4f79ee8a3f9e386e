"""Verify that every job with a SQL equivalent returns the same rows as DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.helpers import assert_same_rows, large_data_plans, query_duckdb
from tripline.cli import JOBS
from tripline.plans.botnet import sql as botnet_sql
from tripline.plans.fraud import sql as fraud_sql
from tripline.plans.honeypot import sql as honeypot_sql
from tripline.plans.sensors import sql as sensor_sql

STATEMENTS = {
    name.lower(): statement
    for module in (fraud_sql, sensor_sql, botnet_sql, honeypot_sql)
    for name, statement in vars(module).items()
    if name.lower() in JOBS
}


def compare_all(spark, data_dir: str) -> dict[str, Future]:
    """Compare the jobs with DuckDB concurrently, since one small job leaves most cores idle."""

    def assert_job_matches_sql(name: str) -> None:
        expected = query_duckdb(data_dir, STATEMENTS[name])
        assert len(expected) > 0
        assert_same_rows(JOBS[name](spark, data_dir), expected)

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(assert_job_matches_sql, name) for name in STATEMENTS}


@pytest.fixture(scope="module")
def on_sample_tables(spark, sample_dir):
    return compare_all(spark, sample_dir)


@pytest.fixture(scope="module")
def on_odd_rows(spark, odd_dir):
    with large_data_plans():
        return compare_all(spark, odd_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql_on_sample_tables(on_sample_tables, name):
    on_sample_tables[name].result()


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql_on_edge_cases_with_large_data_plans(on_odd_rows, name):
    on_odd_rows[name].result()
