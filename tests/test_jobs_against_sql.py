"""Compare each job that can be expressed in SQL with its reference query in DuckDB."""

import re

import pytest

from mobility_mart import crosscheck
from mobility_mart.jobs import get_all_jobs
from tests.compare import assert_matches_sql, get_physical_plan
from tests.tables import LARGE_SCALE_SETTINGS

JOBS = get_all_jobs()
STATEMENTS = crosscheck.load_sql_statements()
SETTINGS = {"sf0.01": {}, "awkward": LARGE_SCALE_SETTINGS, "empty": {}}


def assert_job_matches_sql(spark, name: str, folder: str) -> None:
    result = JOBS[name](spark, folder)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result)
    )
    assert_matches_sql(result, STATEMENTS[name], folder)


@pytest.mark.parametrize("name", sorted(JOBS.keys() - STATEMENTS.keys()))
def test_jobs_without_reference_sql_handle_empty_tables(spark, folders, name):
    assert JOBS[name](spark, folders["empty"]).isEmpty()
