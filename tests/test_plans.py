"""Physical plans: built-in expressions only, pushed-down scans, no single-partition funnels."""

import os

import pytest

from cartwheel.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [jobs.order_fact, jobs.customer_360, jobs.product_mart, jobs.customer_sessions,
                                 jobs.top_decile_orders, jobs.dq_exception_log])
def test_no_python_udfs_in_core_plans(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def _single_partition_inputs(plan: str) -> list[str]:
    """The operator feeding each single-partition exchange."""
    lines = plan.splitlines()
    return [lines[i + 1].strip() for i, line in enumerate(lines) if "Exchange SinglePartition" in line]


def test_fact_size_data_never_goes_through_one_partition(spark, data_dir):
    """Only already-aggregated rows (counts, one-row statistics) meet in one partition."""
    for job in (jobs.order_fact, jobs.top_decile_orders, jobs.customer_dimension_history, jobs.rfm_scores):
        plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")))
        for feeding in _single_partition_inputs(plan):
            assert "Aggregate" in feeding, feeding


def test_feed_scans_read_only_needed_columns(spark, data_dir):
    """The delay report needs only the activity time and landing time of the activity feed."""
    plan = _plan(jobs.late_data_report(spark, os.path.join(data_dir, "sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "activity_feed" in line]
    assert scans
    for scan in scans:
        schema = scan[scan.index("ReadSchema:"):]
        assert "activity_time" in schema and "landed_at" in schema
        assert "activity_type" not in schema and "activity_id" not in schema
