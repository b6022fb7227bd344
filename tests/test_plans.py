"""Plan checks: no Python UDFs and no cartesian products in any job."""

import pytest

from pricelake import jobs

JOBS = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))]
SKIP = {"layers", "full_refresh", "incremental_refresh", "run_metric_query", "station_identity_resolution",
        "latest_price_change_feed", "dashboard_metrics_by_run", "refresh_run_log", "DataFrame", "SparkSession", "Layers", "apply_job_conf"}


@pytest.mark.parametrize("name", sorted(set(JOBS) - SKIP))
def test_plan_is_native(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
