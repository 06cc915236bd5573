"""Check that every job with an SQL definition returns the same result as that query."""

import pytest

from clanlens.catalog import JOBS
from clanlens.definitions import load_sql_definitions
from clanlens.runtime import map_concurrently
from tests.support import assert_matches_definition, physical_plan


@pytest.mark.parametrize("name", load_sql_definitions())
def test_job_matches_sql_definition(spark, awkward_dir, small_dir, name):
    def check_job(data_dir):
        result = JOBS[name](spark, data_dir)
        assert_matches_definition(result, name, data_dir)
        for slow_operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
            assert slow_operator not in physical_plan(result)

    map_concurrently(spark, check_job, [awkward_dir, small_dir])
