"""Test every job against its reference SQL and on empty tables.

The selected cases run concurrently, each in its own Spark session, because on such small inputs a job
spends its time waiting rather than computing.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from jobloom.job_list import all_jobs
from jobloom.job_sql import duckdb_sql
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    run_reference_sql,
    sample_dir,
)

JOBS = all_jobs()
CASES = [
    (name, tables)
    for name, job in JOBS.items()
    if duckdb_sql(job)
    for tables in ("sample", "odd")
]
CASES += [(name, "empty") for name in JOBS]

# Expected row counts for jobs that return rows even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "publish_served_table": 16,
    "profile_raw_columns": 18,
    "company_total": 1,
}

# Jobs that publish to a fixed table name by default. Concurrent cases must each use a unique name.
PUBLISHING_JOBS = ("publish_served_table", "resume_refresh", "title_skill_counts")


@pytest.fixture(scope="module")
def outcomes(request, spark, odd_dir, empty_dir) -> Iterator[dict[str, Future]]:
    data_dirs = {"odd": odd_dir, "empty": empty_dir}

    def run_case(name: str, tables: str) -> None:
        session = spark.newSession()
        data_dir = data_dirs.get(tables) or sample_dir("sf0.001")
        if tables == "odd":
            for key, value in LARGE_SCALE_CONF.items():
                session.conf.set(key, value)
        options = {"table": f"{name}_{tables}"} if name in PUBLISHING_JOBS else {}
        result = JOBS[name](session, data_dir, **options)
        if tables == "empty":
            assert len(result.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
        else:
            assert_same_rows(result, run_reference_sql(JOBS[name], data_dir))

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        item.name: pool.submit(run_case, **item.callspec.params)
        for item in selected_items
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_job(request, outcomes, name, tables):
    outcomes[request.node.name].result()
