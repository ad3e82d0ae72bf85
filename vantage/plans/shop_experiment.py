"""Shop interface experiment: validation checks and the seven-day conversion readout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.operators import experiments as X
from vantage.operators import quality as Q
from vantage.operators.quantiles import approx_quantiles, linear_quantiles
from vantage.operators.sequence import furthest_stage, visits
from vantage.session import fresh_dir, materialize, store_tables
from vantage.sources.tables import read_table

# Product events of the shop; anything else (campaign markers) is dropped.
PRODUCT_EVENTS = ["registration", "login", "product_page", "product_cart", "purchase"]
#: Steps a new user takes on the way to a purchase.
FUNNEL = ["registration", "product_page", "product_cart", "purchase"]
TEST = "simple_ui_test"
CONTROL, TREATMENT = "A", "B"
ALPHA = 0.05


def _participants(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "test_participants")


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shop_events")


def clean_events(events: DataFrame) -> DataFrame:
    """Product events only, identical rows once."""
    return events.where(F.col("event_name").isin(PRODUCT_EVENTS)).dropDuplicates()


def heavy_users(events: DataFrame, q: float = 0.99) -> DataFrame:
    """Users with more events than the interpolated ``q`` quantile of per-user counts."""
    counts = events.groupBy("user_id").agg(F.count("*").alias("events"))
    cutoff = linear_quantiles(counts, "events", [q], (), ["_cut"], method="counts").select("_cut").scalar()
    return counts.where(F.col("events") > cutoff).select("user_id")


def experiment_periods(spark: SparkSession, root: str) -> DataFrame:
    """Participants, registered participants and the registration time span per test."""
    parts = _participants(spark, root).select("ab_test", "user_id").distinct()
    regs = (_events(spark, root).where(F.col("event_name") == "registration")
            .groupBy("user_id").agg(F.min("event_dt").alias("_first"), F.max("event_dt").alias("_last")))
    return (parts.join(regs, "user_id", "left").groupBy("ab_test")
            .agg(F.count("*").alias("participants"), F.count("_first").alias("registered"),
                 F.min("_first").alias("first_registration"), F.max("_last").alias("last_registration")))


def arm_balance(spark: SparkSession, root: str) -> DataFrame:
    """Users per arm in each shop test and the percent difference."""
    return X.arm_balance(_participants(spark, root), "ab_test", "user_id", "group", CONTROL, TREATMENT)


def participant_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Overlap of the two tests' users, and of all participants with users of the event log."""
    p = _participants(spark, root)
    ui = p.where(F.col("ab_test") == "simple_ui_test").select("user_id")
    recs = p.where(F.col("ab_test") == "recs_model_test").select("user_id")
    a = Q.key_overlap(ui, recs, "user_id").select(F.lit("simple_ui_test").alias("left_set"),
                                                  F.lit("recs_model_test").alias("right_set"), "*")
    b = Q.key_overlap(p.select("user_id"), _events(spark, root).select("user_id"), "user_id") \
        .select(F.lit("participants").alias("left_set"), F.lit("shop_events").alias("right_set"), "*")
    return a.unionByName(b)


def null_share_by_event(spark: SparkSession, root: str) -> DataFrame:
    """Rows and missing details per event name."""
    return (Q.null_rate_by_group(_events(spark, root), "details", "event_name")
            .select("event_name", "rows", F.col("nulls").alias("null_details"), "null_share"))


def approx_heavy_user_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p99 of events per user and the exact number of users above it."""
    counts = _events(spark, root).groupBy("user_id").agg(F.count("*").alias("events"))
    cutoff = approx_quantiles(counts, "events", [0.99], accuracy=10000).select("value").scalar()
    return (counts.withColumn("_cut", cutoff)
            .agg(F.count("*").alias("users"), F.first("_cut").cast("double").alias("cutoff"),
                 F.count_if(F.col("events") > F.col("_cut")).alias("heavy_users")))


def run_experiment_roster(spark: SparkSession, root: str, out_path: str) -> dict[str, DataFrame]:
    """Write who takes part in which shop test, and who is left out and why, to new folders below ``out_path``.

    ``roster``: users whose rows all name one test and one group.  ``excluded``:
    the others, with the tests they are in and the reason.  Also returns
    ``per_test``, the users kept and excluded in each test; a user in two tests
    counts in both.
    """
    users = materialize(X.assignment_summary(_participants(spark, root), "ab_test", "user_id", "group", "device"), "assignments")
    tables = {
        "roster": users.where("reason IS NULL").select("user_id", F.col("experiments")[0].alias("ab_test"), "group", "device"),
        "excluded": users.where("reason IS NOT NULL").select("user_id", F.col("experiments").alias("ab_tests"), "reason"),
    }
    stored = store_tables(tables, out_path)
    per_test = users.select(F.explode("experiments").alias("ab_test"), "reason").groupBy("ab_test").agg(
        F.count_if(F.col("reason").isNull()).alias("kept"), F.count_if(F.col("reason").isNotNull()).alias("excluded"))
    return {**stored, "per_test": per_test}


def experiment_roster(spark: SparkSession, root: str) -> DataFrame:
    """One clean assignment per user of all shop tests, without users whose assignment is ambiguous."""
    return run_experiment_roster(spark, root, fresh_dir(spark, "roster"))["roster"]


def shop_arm_funnel(spark: SparkSession, root: str) -> DataFrame:
    """How many users of each test and group get from registration through product page and cart to purchase.

    A step counts only at or after the time of the step before it.
    """
    steps = F.array(*[F.lit(s) for s in FUNNEL])
    number = F.array_position(steps, F.col("event_name")).cast("int")
    events = _events(spark, root).where(F.col("event_name").isin(FUNNEL)).select("user_id", "event_dt", number.alias("step"))
    reached = furthest_stage(events, "user_id", "event_dt", "step", len(FUNNEL))
    counts = (experiment_roster(spark, root).join(reached, "user_id", "left").groupBy("ab_test", "group")
              .agg(F.array(F.count("*"), *[F.count_if(F.col("stage") >= i) for i in range(1, len(FUNNEL) + 1)]).alias("users")))
    previous = F.when(F.col("at") > 0, F.col("all")[F.greatest(F.col("at") - 1, F.lit(0))])
    return (counts.select("ab_test", "group", F.col("users").alias("all"), F.posexplode("users").alias("at", "users"))
            .select("ab_test", "group", F.array(F.lit("assigned"), *[F.lit(s) for s in FUNNEL])[F.col("at")].alias("stage"),
                    (F.col("at") + 1).alias("position"), "users", (F.col("users") / F.col("all")[0]).alias("share_of_assigned"),
                    F.try_divide("users", previous).alias("share_of_previous")))


def shop_arm_revenue_test(spark: SparkSession, root: str) -> DataFrame:
    """Whether group B of each shop test spends more per user than A in the week after registration.

    Users who never registered or bought count with 0.  One-sided Welch test.
    """
    events = (_events(spark, root).where(F.col("event_name").isin("registration", "purchase"))
              .groupBy("user_id", "event_dt", "event_name", "details").agg(F.count("*").alias("copies")))
    anchors = X.first_event_times(events.where("event_name = 'registration'"), "user_id", "event_dt")
    price = F.when(F.col("details").rlike(r"^[0-9]+(\.[0-9]+)?\z"), F.col("details").cast("double")).alias("price")
    purchases = events.where("event_name = 'purchase'").select("user_id", "event_dt", price).where("price > 0")
    spend = X.spend_within(anchors, purchases, "user_id", "event_dt", "price", 7.0)
    users = experiment_roster(spark, root).join(spend, "user_id", "left").fillna(0.0, ["spend"])
    moments = X.arm_moments(users, "group", "spend", (CONTROL, TREATMENT), ["ab_test"])
    tested = X.welch_test(moments, "less")
    return tested.select("ab_test", F.col("n_a").alias("users_a"), F.col("n_b").alias("users_b"), "mean_a", "mean_b",
                         (F.col("mean_b") - F.col("mean_a")).alias("difference"), (-F.col("t")).alias("t"), "p_value")


def _readout_inputs(spark: SparkSession, root: str):
    # The cleaned events feed the heavy-user cutoff, the anchors and the
    # purchases, and the heavy users filter both events and participants, so
    # both are stored once instead of re-deduplicating the event log.
    events = materialize(clean_events(_events(spark, root)), "clean_events")
    heavy = materialize(heavy_users(events), "heavy_users")
    events = events.join(heavy, "user_id", "left_anti")
    assignments = _participants(spark, root)
    users = (X.exclude_contaminated(assignments, "ab_test", "user_id", "group", TEST)
             .join(heavy, "user_id", "left_anti"))
    anchors = X.first_event_times(events.where(F.col("event_name") == "registration"), "user_id", "event_dt")
    buyers = X.converters_within(anchors, events.where(F.col("event_name") == "purchase"), "user_id",
                                 "event_dt", 7.0)
    flagged = users.join(buyers.withColumn("_buyer", F.lit(1)), "user_id", "left")
    return assignments, flagged


def _arm_counts(df: DataFrame, by: list[str]) -> DataFrame:
    arm, buyer = F.col("group"), F.col("_buyer").isNotNull()
    return df.groupBy(*by).agg(
        F.count_if(arm == CONTROL).alias("users_a"), F.count_if(arm == TREATMENT).alias("users_b"),
        F.count_if((arm == CONTROL) & buyer).alias("buyers_a"), F.count_if((arm == TREATMENT) & buyer).alias("buyers_b"))


COLUMNS = ["users_a", "users_b", "buyers_a", "buyers_b", "rate_a", "rate_b", "z", "p_value", "reject"]


def _conversion_readout(spark: SparkSession, root: str) -> DataFrame:
    _, flagged = _readout_inputs(spark, root)
    return X.proportion_test(_arm_counts(flagged, []), ALPHA, "less").select(*COLUMNS)


def segmented_conversion_tests(spark: SparkSession, root: str) -> DataFrame:
    """The conversion z-test per participant device, all devices in one pass."""
    assignments, flagged = _readout_inputs(spark, root)
    devices = assignments.where(F.col("ab_test") == TEST).select("user_id", "device").distinct()
    return X.proportion_test(_arm_counts(flagged.join(devices, "user_id"), ["device"]), ALPHA, "less") \
        .select("device", *COLUMNS)


def conversion_test_power(spark: SparkSession, root: str) -> DataFrame:
    """Achieved power of the shop conversion test at the observed rates and arm sizes."""
    readout = _conversion_readout(spark, root)
    return X.achieved_power(readout, ALPHA).select("users_a", "users_b", "rate_a", "rate_b", "effect_h", "power")


def run_conversion_experiment(spark: SparkSession, root: str, out_path: str) -> dict[str, DataFrame]:
    """Write the readout and the checks it depends on: test periods, arm balance and overlaps."""
    return store_tables({"periods": experiment_periods(spark, root), "arm_balance": arm_balance(spark, root),
                         "overlap": participant_overlap(spark, root), "readout": _conversion_readout(spark, root)}, out_path)


def conversion_experiment_readout(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day purchase conversion per arm with a one-sided pooled z-test (A below B), stored beside its checks."""
    return run_conversion_experiment(spark, root, fresh_dir(spark, "conversion_experiment"))["readout"]


def shop_visits(spark: SparkSession, root: str) -> DataFrame:
    """Visits of every user, a new one after more than 30 minutes without an event: time on site, depth and purchases."""
    events = _events(spark, root).where(F.col("event_name").isin(PRODUCT_EVENTS))
    named = {"product_pages": "product_page", "cart_additions": "product_cart", "purchases": "purchase"}
    found = visits(events, "user_id", "event_dt", "30 minutes", {column: F.col("event_name") == name for column, name in named.items()})
    seconds = F.timestamp_diff("MICROSECOND", F.col("visit_start"), F.col("visit_end")) / 1e6
    return found.select("user_id", "visit_start", "visit_end", seconds.alias("seconds"), "events", *named)
