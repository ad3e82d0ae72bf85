"""Shop experiments: who takes part, how far users get and what they spend."""

import datetime as dt
import random
import tempfile
from statistics import mean, variance

import pytest
from pyspark.sql import functions as F

from vantage.operators.sequence import furthest_stage
from vantage.plans import shop_experiment
from vantage.sources.tables import SCHEMAS


@pytest.mark.parametrize("slices", [1, 7])
def test_stages_count_only_in_order(spark, slices):
    dice = random.Random(1)
    # One user has most events; times repeat, so that several stages share one.
    rows = [(dice.choice([0] * 9 + list(range(40))), dice.randint(0, 60), dice.randint(1, 4)) for _ in range(700)]
    rows += [(100, t, s) for t, s in ((5, 4), (5, 3), (5, 2), (5, 1))] + [(101, 1, 2), (101, 2, 4)]
    expected = {}
    for user in {r[0] for r in rows}:
        at, reached = -1, 0
        while times := [t for u, t, s in rows if u == user and s == reached + 1 and t >= at]:
            at, reached = min(times), reached + 1
        expected[user] = reached
    frame = spark.createDataFrame(rows, "user int, t int, step int").repartition(3)
    assert {r.user: r.stage for r in furthest_stage(frame, "user", "t", "step", 4, slices).collect()} == expected


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up participants and events."""
    root = tempfile.mkdtemp(prefix="shop-")
    people = [("u1", "A", "ui", "pc"), ("u1", "A", "ui", "mac"), ("u2", "A", "ui", "pc"), ("u3", "B", "ui", "pc"), ("u4", "B", "ui", "pc"),
              ("u5", "A", "ui", "pc"), ("u5", "B", "ui", "pc"), ("u6", "A", "ui", "pc"), ("u6", "A", "recs", "pc"), ("u7", "B", "recs", "pc")]
    buy = lambda user, day, text: (user, dt.datetime(2025, 12, day, 10), "purchase", text)
    events = [(f"u{i}", dt.datetime(2025, 12, 1, 10), "registration", "0") for i in range(1, 7)]
    events += [buy("u1", 1, "9.99"), buy("u1", 1, "9.99"), buy("u1", 8, "1"), buy("u1", 9, "100"), buy("u2", 2, "n/a"), buy("u2", 2, "5.\n"),
               buy("u3", 2, "20"), buy("u4", 3, "7.5"), buy("u4", 4, None), buy("u7", 2, "3")]
    spark.createDataFrame(people, SCHEMAS["test_participants"]).write.parquet(f"{root}/test_participants.parquet")
    (spark.createDataFrame(events, SCHEMAS["shop_events"].replace("TIMESTAMP_NTZ", "TIMESTAMP"))
     .withColumn("event_dt", F.col("event_dt").cast("timestamp_ntz")).write.parquet(f"{root}/shop_events.parquet"))
    return root


def test_roster_keeps_unambiguous_users(spark, tables):
    written = shop_experiment.run_experiment_roster(spark, tables, tempfile.mkdtemp(prefix="roster-"))
    assert sorted(map(tuple, written["roster"].collect()), key=str) == [
        ("u1", "ui", "A", None), ("u2", "ui", "A", "pc"), ("u3", "ui", "B", "pc"), ("u4", "ui", "B", "pc"), ("u7", "recs", "B", "pc")]
    assert {(r.user_id, r.reason) for r in written["excluded"].collect()} == {("u5", "several arms"), ("u6", "several experiments")}
    assert {tuple(r) for r in written["per_test"].collect()} == {("ui", 4, 2), ("recs", 1, 1)}


def test_revenue_in_the_first_week(spark, tables):
    rows = {r.ab_test: r for r in shop_experiment.shop_arm_revenue_test(spark, tables).collect()}
    a, b, got = [10.99, 0.0], [20.0, 7.5], rows["ui"]
    assert (got.users_a, got.users_b) == (2, 2) and (got.mean_a, got.mean_b) == pytest.approx((mean(a), mean(b)))
    t = (mean(b) - mean(a)) / (variance(a) / 2 + variance(b) / 2) ** 0.5
    assert (got.difference, got.t) == pytest.approx((mean(b) - mean(a), t)) and 0 < got.p_value < 0.5
    assert (rows["recs"].users_a, rows["recs"].users_b, rows["recs"].mean_a, rows["recs"].t, rows["recs"].p_value) == (0, 1, None, None, None)
