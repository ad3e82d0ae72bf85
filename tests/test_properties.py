"""Properties that must hold for any input: checked on generated small tables."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import _close, _key
from vantage.operators import billing as B
from vantage.operators.cleaning import dedup_keep_smallest
from vantage.operators.experiments import covariate_shares
from vantage.plans import app_experiment, delivery, tickets

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@pytest.mark.parametrize("query", [delivery.retention_curve, delivery.cohort_retention, tickets.region_leaderboard,
                                   app_experiment.sample_size_plan, tickets.recomputed_order_gaps])
def test_results_do_not_depend_on_partitioning(spark, sf001, query):
    results = []
    for parts in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        results.append(sorted(query(spark, sf001).collect(), key=_key))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert len(results[0]) == len(results[1])
    for a, b in zip(*results):
        # Sums of doubles may differ in the last bits with the order of partial sums.
        assert all(_close(x, y, rel=1e-12, abs_=1e-12) for x, y in zip(a, b)), (a, b)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 6), st.sampled_from(["PC", "Mac", None])),
                min_size=1, max_size=40))
def test_covariate_shares_sum_to_100(spark, rows):
    df = spark.createDataFrame(rows, "arm string, user int, device string")
    out = covariate_shares(df, "arm", "user", {"device": F.col("device")}, fill_missing=True).collect()
    totals = {}
    for r in out:
        totals[r.arm] = totals.get(r.arm, 0.0) + (r.pct or 0.0)
    for arm, total in totals.items():
        assert total == pytest.approx(100.0) or total == 0.0


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 4000), st.floats(0, 60000, allow_nan=False), st.integers(0, 400)),
                min_size=1, max_size=12))
def test_cost_is_at_least_the_fee(spark, usage):
    import decimal
    wide = spark.createDataFrame([(i, dt.date(2025, 1, 1), m, mb, s) for i, (m, mb, s) in enumerate(usage)],
                                 "user_id long, month date, minutes long, mb double, messages long")
    plans = spark.createDataFrame([(i, "smart" if i % 2 else "ultra") for i in range(len(usage))],
                                  "user_id long, tariff string")
    money = [decimal.Decimal(x) for x in ("550", "3", "200", "3", "1950", "1", "150", "1")]
    tariffs = spark.createDataFrame(
        [("smart", 500, 15360, 50, *money[:4]), ("ultra", 3000, 30720, 1000, *money[4:])],
        "tariff_name string, minutes_included int, mb_per_month_included int, messages_included int, "
        "rub_monthly_fee decimal(12,2), rub_per_minute decimal(12,2), rub_per_gb decimal(12,2), "
        "rub_per_message decimal(12,2)")
    for r in B.monthly_bill(wide, plans, tariffs).collect():
        assert r.cost >= r.rub_monthly_fee - 1e-9
        assert r.minutes_over >= 0 and r.gb_over >= 0 and r.messages_over >= 0


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 50), st.sampled_from(["u", "v", None]), st.sampled_from([1.0, 2.0, None])),
                min_size=1, max_size=30))
def test_dedup_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "id long, u string, x double")
    once = dedup_keep_smallest(df, "id")
    twice = dedup_keep_smallest(once, "id")
    assert sorted(once.collect(), key=_key) == sorted(twice.collect(), key=_key)
    assert once.count() == df.select("u", "x").distinct().count()
