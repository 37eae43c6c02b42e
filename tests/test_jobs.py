"""Compare every job with its reference SQL on supplied, edge case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from shelfscope.jobs import get_all_jobs, get_reference_sql
from tests.support import (
    STEP_OWNER,
    assert_matches_sql,
    large_input_behavior,
    plan_of,
    recorded_steps,
    get_dataset_dir,
)

JOBS = get_all_jobs()


@pytest.fixture(scope="module", params=["supplied", "odd", "empty"])
def data_dir(request, spark, odd_tables, empty_tables):
    data_dirs = {
        "supplied": get_dataset_dir("sf0.01"),
        "odd": odd_tables,
        "empty": empty_tables,
    }
    with large_input_behavior(spark) if request.param == "odd" else nullcontext():
        yield data_dirs[request.param]


@pytest.fixture(scope="module")
def runs(request, spark, data_dir):
    """Yield a future of the result rows and query plans for each selected job.

    Jobs run concurrently because a single job leaves most cores idle.
    """

    def run_job(name):
        spark.sparkContext.setLocalProperty(STEP_OWNER, name)
        result_df = JOBS[name](spark, data_dir)
        job_dfs = [result_df, *(step.rows for step in steps if step.owner == name)]
        return result_df.toArrow(), "".join(map(plan_of, job_dfs))

    tests = [item for item in request.session.items if item.module is request.module]
    with recorded_steps() as steps, ThreadPoolExecutor(4) as pool:
        selected_jobs = dict.fromkeys(test.callspec.params["name"] for test in tests)
        yield {name: pool.submit(run_job, name) for name in selected_jobs}


@pytest.mark.parametrize("name", JOBS)
def test_job(runs, data_dir, empty_tables, name):
    result, plan = runs[name].result()
    if sql := get_reference_sql(JOBS[name]):
        assert_matches_sql(result, sql, data_dir)
    else:
        assert (result.num_rows == 0) == (data_dir == empty_tables)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "EvalPython" not in plan
