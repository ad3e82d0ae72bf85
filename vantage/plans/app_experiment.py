"""App recommendation experiment: design from history, monitoring and readout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.operators import experiments as X
from vantage.operators.cleaning import impute_group_mean, trim_upper_quantile
from vantage.operators.metrics import top_k
from vantage.operators.quantiles import mann_whitney
from vantage.session import fresh_dir, materialize, store_tables
from vantage.sources.tables import read_table

GOOD_PAGES = 4
RELATIVE_LIFT = 0.03
ALPHA, POWER = 0.05, 0.8


def _sessions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "app_sessions")


def unique_sessions(sessions: DataFrame) -> DataFrame:
    """One row per session_id (copies of a session are identical)."""
    return sessions.dropDuplicates(["session_id"])


def _history(spark: SparkSession, root: str) -> DataFrame:
    return unique_sessions(_sessions(spark, root).where(F.col("test_group").isNull()))


def _test(spark: SparkSession, root: str) -> DataFrame:
    return unique_sessions(_sessions(spark, root).where(F.col("test_group").isNotNull()))


def _good() -> F.Column:
    return F.coalesce(F.col("page_counter") >= GOOD_PAGES, F.lit(False))


def arm_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Users assigned to both arms: each shop test and the app test."""
    shop = X.arm_overlap(read_table(spark, root, "test_participants"), F.col("ab_test"), "user_id", "group")
    app = X.arm_overlap(_sessions(spark, root).where(F.col("test_group").isNotNull()),
                        F.lit("app_test"), "user_id", "test_group")
    return shop.unionByName(app)


def covariate_balance(spark: SparkSession, root: str) -> DataFrame:
    """Percent of each arm's users per device and per region."""
    test = _sessions(spark, root).where(F.col("test_group").isNotNull())
    return X.covariate_shares(test, "test_group", "user_id", {"device": F.col("device"), "region": F.col("region")})


def daily_session_success_rate(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of history sessions with four or more pages."""
    return (_history(spark, root).groupBy("session_date")
            .agg(F.count("*").alias("sessions"), F.count_if(_good()).alias("good_sessions"))
            .withColumn("success_share", F.col("good_sessions") / F.col("sessions")))


def daily_registered_share(spark: SparkSession, root: str) -> DataFrame:
    """Daily active history users and the registered share of them."""
    per_user = (_sessions(spark, root).where(F.col("test_group").isNull())
                .groupBy("session_date", "user_id").agg(F.max(F.col("registration_flag") == 1).alias("_reg")))
    return (per_user.groupBy("session_date")
            .agg(F.count("*").alias("users"), F.count_if(F.col("_reg")).alias("registered"))
            .withColumn("registered_share", F.col("registered") / F.col("users")))


def sample_size_plan(spark: SparkSession, root: str) -> DataFrame:
    """Users per arm to detect a 3% relative lift in session success, overall and per device."""
    daily = materialize(_history(spark, root).groupBy("session_date", "device")
                        .agg(F.count("*").alias("_n"), F.count_if(_good()).alias("_g")), "daily_success")
    overall = daily.groupBy("session_date").agg(F.sum("_n").alias("_n"), F.sum("_g").alias("_g")) \
        .withColumn("segment", F.lit("all"))
    per_day = daily.withColumnRenamed("device", "segment").unionByName(overall)
    base = per_day.groupBy("segment").agg(F.avg(F.col("_g") / F.col("_n")).alias("baseline"))
    target = F.col("baseline") * (1 + RELATIVE_LIFT)
    h, n_raw = X.cohens_h_sample_size(F.col("baseline"), F.col("target"), ALPHA, POWER)
    return (base.withColumn("target", target).withColumn("effect_h", h).withColumn("n_raw", n_raw)
            .withColumn("n_per_arm", F.ceil("n_raw").cast("bigint")))


def experiment_duration(spark: SparkSession, root: str) -> DataFrame:
    """Days needed to reach the planned sample in both arms at historical daily traffic."""
    n_raw = sample_size_plan(spark, root).where(F.col("segment") == "all").select("n_raw").scalar()
    daily_users = (_sessions(spark, root).where(F.col("test_group").isNull())
                   .groupBy("session_date").agg(F.count_distinct("user_id").alias("_u")))
    return (daily_users.agg(F.ceil(F.avg("_u")).cast("bigint").alias("avg_daily_users"))
            .withColumn("n_raw", n_raw)
            .select("n_raw", "avg_daily_users",
                    F.ceil(2 * F.col("n_raw") / F.col("avg_daily_users")).cast("bigint").alias("days")))


def daily_volume_check(spark: SparkSession, root: str) -> DataFrame:
    """Two-sided Welch test on daily distinct sessions of the two arms."""
    daily = _test(spark, root).groupBy("session_date", "test_group").agg(F.count("*").alias("sessions"))
    t = X.welch_test(X.arm_moments(daily, "test_group", "sessions"), "two-sided")
    return t.select(F.col("n_a").alias("days_a"), F.col("n_b").alias("days_b"), "mean_a", "mean_b", "t", "df",
                    "p_value", (F.col("p_value") <= ALPHA).alias("differs"))


def _session_readout(spark: SparkSession, root: str) -> DataFrame:
    test = materialize(_test(spark, root), "test_sessions")
    both = (test.groupBy("user_id").agg(F.count_distinct("test_group").alias("_g"))
            .where(F.col("_g") > 1).select("user_id"))
    kept = test.join(both, "user_id", "left_anti")
    arm, good = F.col("test_group"), _good()
    counts = kept.agg(F.count_if(arm == "A").alias("sessions_a"), F.count_if(arm == "B").alias("sessions_b"),
                      F.count_if((arm == "A") & good).alias("success_a"),
                      F.count_if((arm == "B") & good).alias("success_b"))
    out = X.proportion_test(counts, ALPHA, "less", n=("sessions_a", "sessions_b"), x=("success_a", "success_b"))
    ok = ((F.col("success_a") > 10) & (F.col("success_b") > 10)
          & (F.col("sessions_a") - F.col("success_a") > 10) & (F.col("sessions_b") - F.col("success_b") > 10))
    return out.select("sessions_a", "sessions_b", "success_a", "success_b", "rate_a", "rate_b",
                      (F.col("rate_b") - F.col("rate_a")).alias("lift"), ok.alias("counts_ok"),
                      "z", "p_value", "reject")


def most_active_user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Every history session of the user with the most sessions."""
    hist = materialize(_history(spark, root), "history_sessions")
    top = top_k(hist.groupBy("user_id").agg(F.count("*").alias("sessions")), "sessions", ["user_id"], 1)
    # A single user id: broadcasting it is safe.
    return hist.join(F.broadcast(top.select("user_id")), "user_id", "left_semi").select(
        "session_id", "user_id", "session_date", "session_start_ts", "session_number", "registration_flag",
        "page_counter", "region", "device")


def two_group_usage_comparison(spark: SparkSession, root: str, first: str = "EU",
                               second: str = "CIS") -> DataFrame:
    """Pages per user in two regions: one-sided Welch on p99-trimmed values, Mann-Whitney on all."""
    per_user = (unique_sessions(_sessions(spark, root)).groupBy("user_id")
                .agg(F.coalesce(F.sum("page_counter"), F.lit(0)).cast("double").alias("pages"),
                     F.count("*").alias("_rows"), F.count("region").alias("_with_region"),
                     F.count_distinct("region").alias("_regions"), F.max("region").alias("region")))
    users = per_user.where((F.col("_regions") == 1) & (F.col("_with_region") == F.col("_rows"))
                           & F.col("region").isin(first, second)).select("user_id", "region", "pages")
    users = materialize(users)
    trimmed = trim_upper_quantile(users, "pages", 0.99, ["region"], method="counts")
    w = X.welch_test(X.arm_moments(trimmed, "region", "pages", (first, second)), "greater")
    welch = w.select(F.lit("welch").alias("test"), F.col("n_a").alias("n1"), F.col("n_b").alias("n2"),
                     F.col("t").alias("statistic"), "p_value")
    mw = mann_whitney(users.withColumn("_first", F.col("region") == first), "pages", "_first", "greater")
    mwrow = mw.select(F.lit("mann_whitney").alias("test"), "n1", "n2", F.col("u").alias("statistic"), "p_value")
    return welch.unionByName(mwrow).withColumn("reject", F.col("p_value") <= ALPHA)


def impute_page_counter_mean(spark: SparkSession, root: str) -> DataFrame:
    """Missing page counts filled with the mean of sessions sharing region and device."""
    s = _sessions(spark, root).select("session_id", "region", "device", "page_counter")
    return impute_group_mean(s, "page_counter", ["region", "device"], "page_counter_filled") \
        .select("session_id", "region", "device", "page_counter", "page_counter_filled")


def run_session_experiment(spark: SparkSession, root: str, out_path: str) -> dict[str, DataFrame]:
    """Write the readout of the app test and the checks made before it: overlap, balance and daily volume."""
    return store_tables({"overlap": arm_overlap(spark, root), "balance": covariate_balance(spark, root),
                         "daily_volume": daily_volume_check(spark, root), "readout": _session_readout(spark, root)}, out_path)


def session_experiment_readout(spark: SparkSession, root: str) -> DataFrame:
    """Successful-session share per arm, lift, sample adequacy and a one-sided pooled z-test, stored beside its checks."""
    return run_session_experiment(spark, root, fresh_dir(spark, "session_experiment"))["readout"]
