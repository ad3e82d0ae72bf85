"""A/B-test validation and significance tests as Spark jobs.

Executors reduce the rows to sufficient statistics (counts, sums, sums of
squares per arm); the test statistic and p-value are then column expressions
on those few aggregated rows.  Sets of users are distinct key DataFrames used
with semi and anti joins, never Python sets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vantage.functions.stats import normal_cdf, normal_quantile, pooled_z, t_one_sided_p, t_two_sided_p, welch


def arm_overlap(assignments: DataFrame, experiment: Column, user: str, arm: str) -> DataFrame:
    """Per experiment: assigned users, users seen in more than one arm and their share."""
    per_user = (assignments.select(experiment.alias("experiment"), user, arm).distinct()
                .groupBy("experiment", user).agg(F.count(arm).alias("_arms")))
    return (per_user.groupBy("experiment")
            .agg(F.count("*").alias("users"), F.count_if(F.col("_arms") > 1).alias("both_arms"))
            .withColumn("both_share", F.col("both_arms") / F.col("users")))


def arm_balance(assignments: DataFrame, experiment: str, user: str, arm: str,
                control: str = "A", treatment: str = "B") -> DataFrame:
    """Distinct users per arm and ``100 * |A - B| / A`` per experiment."""
    distinct = assignments.select(experiment, user, arm).distinct()
    counts = distinct.groupBy(experiment).agg(F.count_if(F.col(arm) == control).alias("users_a"),
                                              F.count_if(F.col(arm) == treatment).alias("users_b"))
    return counts.withColumn("pct_diff", F.try_divide(100.0 * F.abs(F.col("users_a") - F.col("users_b")),
                                                      F.col("users_a")))


def covariate_shares(df: DataFrame, arm: str, user: str, covariates: dict[str, Column],
                     fill_missing: bool = False) -> DataFrame:
    """Percent of an arm's users per covariate value (a user may count under several values).

    With ``fill_missing`` every value seen in any arm appears for every arm,
    with 0 users where absent.
    """
    names = list(covariates)
    src = df.select(arm, user, *[c.cast("string").alias(n) for n, c in covariates.items()])
    long = (src.unpivot([arm, user], names, "covariate", "value").where(F.col("value").isNotNull())
            .select(arm, "covariate", "value", user).distinct())
    counts = long.groupBy(arm, "covariate", "value").agg(F.count("*").alias("users"))
    if fill_missing:
        # The arms (a handful of experiment groups) as one sorted array, spread
        # over every (covariate, value) seen, then the observed counts joined on.
        arms = counts.select(F.array_sort(F.collect_set(arm))).scalar()
        domain = counts.select("covariate", "value").distinct().withColumn(arm, F.explode(arms))
        counts = domain.join(counts, [arm, "covariate", "value"], "left") \
            .withColumn("users", F.coalesce(F.col("users"), F.lit(0)))
    total = F.sum("users").over(Window.partitionBy(arm, "covariate"))
    return counts.select(arm, "covariate", "value", F.col("users").cast("bigint").alias("users"),
                         F.try_divide(100.0 * F.col("users"), total).alias("pct"))


def first_event_times(events: DataFrame, user: str, ts: str, name: str = "anchor") -> DataFrame:
    """Earliest ``ts`` per user (one row per user, so a heavy user costs one row)."""
    return events.groupBy(user).agg(F.min(ts).alias(name))


def converters_within(anchors: DataFrame, goals: DataFrame, user: str, ts: str, days: float = 7.0) -> DataFrame:
    """Users with a goal event at or after their anchor and at most ``days`` x 24 hours later."""
    window_us = int(days * 24 * 3600 * 1_000_000)
    elapsed = F.timestamp_diff("MICROSECOND", F.col("anchor"), F.col(ts))
    hits = (goals.select(user, ts).join(anchors, user)
            .where((elapsed >= 0) & (elapsed <= window_us)))
    return hits.select(user).distinct()


def proportion_test(counts: DataFrame, alpha: float = 0.05, alternative: str = "less",
                    n: tuple[str, str] = ("users_a", "users_b"),
                    x: tuple[str, str] = ("buyers_a", "buyers_b")) -> DataFrame:
    """Add rates, the pooled z of A minus B, its p-value and the decision."""
    na, nb = F.col(n[0]), F.col(n[1])
    xa, xb = F.col(x[0]), F.col(x[1])
    z = pooled_z(xa, na, xb, nb)
    if alternative == "less":
        p = normal_cdf(z)
    elif alternative == "greater":
        p = 1 - normal_cdf(z)
    else:
        p = 2 * normal_cdf(-F.abs(z))
    return (counts.withColumn("rate_a", F.try_divide(xa.cast("double"), na))
            .withColumn("rate_b", F.try_divide(xb.cast("double"), nb))
            .withColumn("z", z).withColumn("p_value", p)
            .withColumn("reject", F.col("p_value") <= alpha))


def arm_moments(values: DataFrame, arm: str, value: str, arms: tuple[str, str] = ("A", "B"),
                by: Sequence[str] = ()) -> DataFrame:
    """Count, mean and sample variance of ``value`` in each of two arms: one row, or one per group."""
    out = []
    for tag, a in zip(("a", "b"), arms):
        v = F.when(F.col(arm) == a, F.col(value).cast("double"))
        out += [F.count(v).alias(f"n_{tag}"), F.avg(v).alias(f"mean_{tag}"), F.var_samp(v).alias(f"var_{tag}")]
    return values.groupBy(*by).agg(*out)


def welch_test(moments: DataFrame, alternative: str = "two-sided") -> DataFrame:
    """Welch t-test on a row from ``arm_moments``: adds t, df and p_value."""
    t, df = welch(F.col("mean_a"), F.col("var_a"), F.col("n_a"), F.col("mean_b"), F.col("var_b"), F.col("n_b"))
    out = moments.withColumn("t", t).withColumn("df", df)
    if alternative == "two-sided":
        p = t_two_sided_p(F.col("t"), F.col("df"))
    else:
        p = t_one_sided_p(F.col("t"), F.col("df"), alternative)
    return out.withColumn("p_value", p)


def cohens_h_sample_size(baseline: Column, target: Column, alpha: float = 0.05, power: float = 0.8):
    """Per-arm sample size for two proportions from Cohen's h (two-sided alpha).

    Returns ``(effect_h, n_raw)``: ``n = 2 ((z[1-alpha/2] + z[power]) / h)^2``.
    """
    h = F.abs(2 * F.asin(F.sqrt(target)) - 2 * F.asin(F.sqrt(baseline)))
    z_sum = normal_quantile(1 - alpha / 2) + normal_quantile(power)
    n_raw = F.when(h > 0, 2 * F.pow(F.lit(z_sum) / h, 2))
    return h, n_raw


def achieved_power(counts: DataFrame, alpha: float = 0.05, n: tuple[str, str] = ("users_a", "users_b"),
                   rate: tuple[str, str] = ("rate_a", "rate_b")) -> DataFrame:
    """Power of a one-sided two-proportion test at the observed rates and arm sizes (Cohen's h).

    power = Phi(|h| * sqrt(n_a n_b / (n_a + n_b)) - z[1 - alpha]).
    """
    h = F.abs(2 * F.asin(F.sqrt(F.col(rate[1]))) - 2 * F.asin(F.sqrt(F.col(rate[0]))))
    na, nb = F.col(n[0]).cast("double"), F.col(n[1]).cast("double")
    z = h * F.sqrt(na * nb / (na + nb)) - F.lit(normal_quantile(1 - alpha))
    return counts.withColumn("effect_h", h).withColumn("power", normal_cdf(z))


def assignment_summary(assignments: DataFrame, experiment: str, user: str, arm: str, attribute: str) -> DataFrame:
    """One row per user: the experiments and the arm they are assigned to, and why that is ambiguous, if it is.

    ``reason`` is ``several experiments``, ``several arms`` or null.
    ``attribute`` is null where a user's rows differ in it.
    """
    one = lambda c: F.when(F.min(c) == F.max(c), F.min(c)).alias(c)
    users = assignments.groupBy(user).agg(F.array_sort(F.collect_set(experiment)).alias("experiments"), one(arm), one(attribute))
    return users.withColumn("reason", F.when(F.size("experiments") > 1, "several experiments").when(F.col(arm).isNull(), "several arms"))


def spend_within(anchors: DataFrame, purchases: DataFrame, user: str, ts: str, amount: str, days: float) -> DataFrame:
    """Total ``amount`` per user from their anchor to ``days`` x 24 hours later, both ends included."""
    elapsed = F.timestamp_diff("MICROSECOND", F.col("anchor"), F.col(ts))
    return (purchases.join(anchors, user).where(elapsed.between(0, int(days * 24 * 3600 * 1_000_000)))
            .groupBy(user).agg(F.sum(amount).alias("spend")))


def exclude_contaminated(assignments: DataFrame, experiment: str, user: str, arm: str,
                         test: str) -> DataFrame:
    """Distinct (user, arm) of ``test`` without users also listed in another test or in both arms."""
    mine = assignments.where(F.col(experiment) == test)
    elsewhere = assignments.where(F.col(experiment) != test).select(user)
    two_arms = (mine.groupBy(user).agg(F.count_distinct(arm).alias("_n")).where(F.col("_n") > 1).select(user))
    return (mine.select(user, arm).distinct()
            .join(elsewhere, user, "left_anti").join(two_arms, user, "left_anti"))
