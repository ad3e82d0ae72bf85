"""Physical plans: no pair-producing joins or Python evaluation, and scans pruned and filtered."""

import pytest

from tests.queries import QUERIES
from vantage.plans import delivery, shop_experiment

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_no_cartesian_or_python_operators(spark, sf001, name):
    plan = _plan(QUERIES[name](spark, sf001))
    assert not [op for op in FORBIDDEN if op in plan]


def test_daily_active_users_scan_is_filtered_and_pruned(spark, sf001):
    plan = _plan(delivery.daily_active_users(spark, sf001))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "EqualTo(event,order)" in scan
    assert "ReadSchema: struct<log_date:date,user_id:string,event:string>" in scan


def test_null_share_by_event_reads_two_columns(spark, sf001):
    plan = _plan(shop_experiment.null_share_by_event(spark, sf001))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "ReadSchema: struct<event_name:string,details:string>" in scan
