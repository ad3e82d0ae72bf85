"""Usage alerts while records stream in, plan advice, and dishes that share orders."""

import datetime as dt
import tempfile
from itertools import combinations

from vantage.operators import billing
from vantage.operators.metrics import bought_together
from vantage.plans.billing import run_plan_fit_review
from vantage.session import fresh_dir
from vantage.sources.tables import SCHEMAS
from vantage.streaming import monitors

TARIFFS = [("small", 10, 100, 2, 100, 3, 200, 3), ("large", 1000, 9000, 50, 400, 1, 150, 1)]


def _tariffs(spark):
    return spark.createDataFrame(TARIFFS, "tariff_name string, minutes_included int, mb_per_month_included int, messages_included int, "
                                 "rub_monthly_fee int, rub_per_minute int, rub_per_gb int, rub_per_message int")


def test_alerts_survive_restarts_late_and_repeated_records(spark):
    source, state = tempfile.mkdtemp(prefix="usage-"), fresh_dir(spark, "alerts")
    users = spark.createDataFrame([(1, "small"), (2, "small"), (2, "large"), (3, None), (4, "gone")], "user_id long, tariff string").selectExpr(
        "*", "CAST(NULL AS date) AS churn_date")

    def deliver(rows):
        spark.createDataFrame([(f"{u}_{i}", u, dt.date(2025, m, d), x) for i, u, m, d, x in rows], SCHEMAS["calls"]).coalesce(1).write.mode(
            "append").parquet(source)
        calls = spark.readStream.schema(SCHEMAS["calls"]).parquet(source)
        records = calls.selectExpr("'minutes' AS meter", "id", "user_id", "call_date AS record_date", "duration AS amount")
        monitors.start_update_log(monitors.allowance_updates(records, users, _tariffs(spark)), f"{state}/table",
                                  f"{state}/checkpoint").awaitTermination()
        found = monitors.current_table(spark, f"{state}/table", ["user_id", "month", "meter"], ["allowance", "crossed_on"])
        return {(r.user_id, r.month.month): r.crossed_on and r.crossed_on.day for r in found.collect()}

    # Ten times 0.1 with 9 minutes is exactly the allowance of 10, not more.
    exact = [(i, 1, 3, 5, 0.1) for i in range(10)] + [(10, 1, 3, 5, 9.0)]
    first = [(20, 1, 1, 20, 6.0), (21, 1, 1, 25, 6.0), (22, 1, 2, 1, 50.0), (23, 2, 1, 1, 99.0), (24, 3, 1, 1, 99.0), (25, 4, 1, 1, 99.0)]
    assert deliver(first + exact) == {(1, 1): 25, (1, 2): 1, (1, 3): None}
    assert deliver(first + exact) == {(1, 1): 25, (1, 2): 1, (1, 3): None}
    assert deliver([(30, 1, 1, 3, 4.5), (31, 1, 3, 31, 0.01)]) == {(1, 1): 20, (1, 2): 1, (1, 3): 31}


def test_equal_costs_keep_the_current_plan(spark):
    wide = spark.createDataFrame([(u, dt.date(2025, m, 1), minutes, None, None) for u, m, minutes in (
        (1, 1, 110), (2, 1, 200), (2, 2, None), (3, 1, 110), (4, 1, 900), (5, 1, 5))], "user_id long, month date, minutes long, mb double, messages long")
    users = spark.createDataFrame([(1, "small", None), (2, "small", None), (3, "large", None), (3, "large", None), (4, "small", dt.date(2025, 2, 1)),
                                   (5, "small", None), (5, "large", None)], "user_id long, tariff string, churn_date date")
    got = {r.user_id: tuple(r)[1:] for r in billing.plan_fit(wide, users, _tariffs(spark)).collect()}
    assert got == {1: ("small", 1, 400.0, "small", 400.0, 0.0), 2: ("small", 2, 770.0, "small", 770.0, 0.0), 3: ("large", 1, 400.0, "large", 400.0, 0.0)}


def test_plan_review_is_written_with_a_report(spark, sf001):
    out = run_plan_fit_review(spark, sf001, f"{tempfile.mkdtemp(prefix='plans-')}/review")
    rows, report = out["review"].collect(), {r.tariff: r for r in out["per_plan"].collect()}
    assert sum(r.users for r in report.values()) == len(rows) and all(r.saving >= 0 for r in rows)
    assert sum(r.better_on_another_plan for r in report.values()) == sum(r.tariff != r.best_tariff for r in rows) > 0


def test_pairs_against_every_basket(spark):
    lines = [("r1", 1, "a"), ("r1", 1, "b"), ("r1", 1, "b"), ("r1", 1, "c"), ("r1", 2, "a"), ("r1", 2, "b"), ("r1", 3, "a"), ("r2", 1, "b"), ("r2", 1, "a"),
             (None, 5, "a"), (None, 5, "b"), ("r1", None, "a"), ("r1", 4, None)]
    baskets = {}
    for group, basket, item in lines:
        if None not in (group, basket, item):
            baskets.setdefault((group, basket), set()).add(item)
    count = lambda g, *items: sum(set(items) <= b for (group, _), b in baskets.items() if group == g)
    expected = {(g, a, b, count(g, a, b), count(g, a), count(g, b), count(g, a, b) * count(g) / count(g, a) / count(g, b))
                for (g, _), basket in baskets.items() for a, b in combinations(sorted(basket), 2)}
    frame = spark.createDataFrame(lines, "shop string, basket long, item string")
    assert {tuple(r) for r in bought_together(frame, "shop", "basket", "item").collect()} == expected
