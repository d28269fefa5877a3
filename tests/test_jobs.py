"""Test each job against its reference SQL, on sample tables with injected dirty data and on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from searoom.plans import sql
from searoom.plans.catalogue import discover_jobs
from tests.building import read_tables, inject_dirty_data, write_tables
from tests.comparing import assert_same_rows, run_reference_sql

JOBS_WITH_SQL = [name for name in discover_jobs() if name in sql.names()]
JOBS_WITHOUT_SQL = [name for name in discover_jobs() if name not in JOBS_WITH_SQL]


@pytest.fixture(scope="module")
def folders(spark, tables, tmp_path_factory):
    return {
        "rough": write_tables(
            tmp_path_factory.mktemp("rough"), **inject_dirty_data(read_tables(tables))
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since small jobs spend most of their time in single-threaded planning."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(name, data):
        return discover_jobs()[name](spark, folders[data]).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {(case["name"], case["data"]): pool.submit(run_job, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("data", ["rough", "empty"])
def test_job_matches_reference_sql(results, folders, name, data):
    expected = run_reference_sql(folders[data], name)
    assert expected.num_rows or data == "empty"
    assert_same_rows(results[name, data].result(), expected)


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
@pytest.mark.parametrize("data", ["empty"])
def test_job_returns_no_rows_for_empty_input(results, name, data):
    assert results[name, data].result().num_rows == 0
