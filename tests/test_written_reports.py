"""Jobs leave their tables and checks behind for others to read."""

import tempfile

import pytest

from vantage.plans import app_experiment, billing, shop_experiment, tickets


@pytest.fixture(scope="module")
def stored(spark, sf001):
    def run(job):
        out = tempfile.mkdtemp(prefix="reports-")
        names = job(spark, sf001, out)
        return {name: spark.read.parquet(f"{out}/{name}") for name in names}
    return run


def test_billing_leaves_bills_checks_and_plan_reports(stored):
    tables = stored(billing.run_subscriber_billing)
    assert set(tables) == {"checks", "bills", "plan_average_spend", "plan_overpayment"}
    spend = {r.tariff: r.users for r in tables["plan_average_spend"].collect()}
    billed = {r.tariff: r["count"] for r in tables["bills"].select("tariff", "user_id").distinct().groupBy("tariff").count().collect()}
    assert spend and all(0 < n <= billed[plan] for plan, n in spend.items())
    assert {"several_plans", "zero_calls", "zero_sessions"} <= {r.check for r in tables["checks"].collect()}


def test_quarantine_is_counted(stored):
    tables = stored(billing.run_usage_validation)
    assert sum(r.records for r in tables["counts"].collect()) == tables["quarantine"].count() > 0


def test_prepared_orders_agree_with_their_audit(stored):
    tables = stored(tickets.run_ticket_preparation)
    steps = tables["row_audit"].orderBy("step_order").collect()
    assert steps[-1].rows_after == tables["prepared"].count() > 0
    assert steps[0].rows_after - sum(s.removed for s in steps) == steps[-1].rows_after


def test_readouts_lie_beside_their_checks(stored):
    tables = stored(shop_experiment.run_conversion_experiment)
    assert tables["periods"].count() == tables["arm_balance"].count() == 2 and tables["readout"].count() == 1
    tables = stored(app_experiment.run_session_experiment)
    assert set(tables) == {"overlap", "balance", "daily_volume", "readout"} and tables["daily_volume"].count() == 1
