"""Bounded-error queries stay within their stated error against exact answers."""

import numpy as np

from tests.compare import duckdb_connection
from vantage.plans import delivery, shop_experiment, tickets


def test_revenue_percentile_ranks_within_one_percent(spark, sf001):
    con = duckdb_connection(sf001)
    values = con.sql("SELECT lower(trim(currency_code)) AS c, revenue FROM ticket_orders").df()
    for r in tickets.approx_revenue_percentiles(spark, sf001).collect():
        vals = np.sort(values.loc[values.c == r.currency, "revenue"].to_numpy())
        assert r.rows == len(vals)
        assert r.value in set(vals)
        lo, hi = np.searchsorted(vals, r.value, "left"), np.searchsorted(vals, r.value, "right")
        target = r.q * len(vals)
        # Some rank of the returned value lies within 1% of the rows of the target rank.
        assert lo - 0.01 * len(vals) <= target <= hi + 0.01 * len(vals)


def test_heavy_user_cutoff_rank_and_exact_counts(spark, sf001):
    con = duckdb_connection(sf001)
    counts = np.sort(con.sql("SELECT count(*) AS n FROM shop_events GROUP BY user_id").df()["n"].to_numpy())
    r = shop_experiment.approx_heavy_user_cutoff(spark, sf001).collect()[0]
    assert r.users == len(counts)
    lo, hi = np.searchsorted(counts, r.cutoff, "left"), np.searchsorted(counts, r.cutoff, "right")
    assert lo - 0.005 * len(counts) <= 0.99 * len(counts) <= hi + 0.005 * len(counts)
    assert r.heavy_users == int((counts > r.cutoff).sum())


def test_approximate_dau_within_five_percent(spark, sf001):
    exact = {r.log_date: r.dau for r in delivery.daily_active_users(spark, sf001).collect()}
    approx = {r.log_date: r.dau_estimate for r in delivery.approx_daily_active_users(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_sketch_within_five_percent_on_large_days(spark):
    from pyspark.sql import functions as F

    from vantage.operators.metrics import approx_daily_active_users
    # Generated log: two days with 60,000 and 120,000 distinct users, each user several rows.
    log = (spark.range(0, 540_000).select((F.col("id") % 180_000).alias("user"),
                                          F.when(F.col("id") % 180_000 < 60_000, "d1").otherwise("d2").alias("day")))
    got = {r.day: r.dau_estimate for r in approx_daily_active_users(log, "user", "day", F.lit(True)).collect()}
    assert abs(got["d1"] - 60_000) <= 3_000 and abs(got["d2"] - 120_000) <= 6_000
