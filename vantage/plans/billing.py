"""Subscriber usage metering and monthly billing reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.operators import billing as B
from vantage.session import fresh_dir, store_tables
from vantage.sources.tables import read_table


def _records(spark: SparkSession, root: str) -> DataFrame:
    calls, internet, messages = (read_table(spark, root, n) for n in ("calls", "internet_sessions",
                                                                      "text_messages"))
    return B.usage_records(calls, internet, messages)


def monthly_usage(spark: SparkSession, root: str) -> DataFrame:
    """Calls, megabytes and messages metered per subscriber and calendar month (long form)."""
    return B.monthly_usage(_records(spark, root))


def usage_wide(spark: SparkSession, root: str) -> DataFrame:
    """One usage row per subscriber-month; an unused service stays null."""
    return B.usage_wide(_records(spark, root))


def activity_months(spark: SparkSession, root: str) -> DataFrame:
    """Subscriber-months with positive usage of any service."""
    return B.activity_months(B.usage_wide(_records(spark, root)))


def active_subscriber_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of subscriber rows without a churn date."""
    return B.active_share(read_table(spark, root, "subscribers"))


def subscriber_billing_checks(spark: SparkSession, root: str) -> DataFrame:
    """What to look at before billing: missing subscriber values, users with several plans and zero usage.

    One row per check with failing rows (users for ``several_plans``), all rows and their share.
    """
    def check(name: str, failing: Column, total: Column) -> Column:
        return F.struct(F.lit(name).alias("check"), failing.alias("failing"), total.alias("total"))

    subscribers = read_table(spark, root, "subscribers")
    columns = ("age", "churn_date", "city", "first_name", "last_name", "reg_date", "tariff")
    rows = F.count(F.lit(1))
    plans = subscribers.groupBy("user_id").agg(F.min("tariff").alias("first"), F.max("tariff").alias("last"))
    found = [
        subscribers.agg(F.array(*[check(f"null_{c}", F.count_if(F.col(c).isNull()), rows) for c in columns]).alias("c")),
        plans.agg(F.array(check("several_plans", F.count_if(F.col("first") != F.col("last")), F.count("user_id"))).alias("c")),
        read_table(spark, root, "calls").agg(F.array(check("zero_calls", F.count_if(F.col("duration") == 0), rows)).alias("c")),
        read_table(spark, root, "internet_sessions").agg(
            F.array(check("zero_sessions", F.count_if(F.col("mb_used") == 0), rows)).alias("c")),
    ]
    return reduce(DataFrame.unionAll, found).select(F.inline("c")).withColumn("share", F.try_divide("failing", "total"))


def multi_plan_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers listed with more than one plan."""
    return B.multi_valued_keys(read_table(spark, root, "subscribers"), "user_id", "tariff")


def _bills(spark: SparkSession, root: str) -> DataFrame:
    subscribers = read_table(spark, root, "subscribers")
    wide = B.usage_wide(_records(spark, root))
    return B.monthly_bill(wide, B.subscriber_plans(subscribers), read_table(spark, root, "tariffs"))


def plan_overage(spark: SparkSession, root: str) -> DataFrame:
    """Usage above the plan allowance per billed subscriber-month with a known plan."""
    return (_bills(spark, root).where(F.col("rub_monthly_fee").isNotNull())
            .select("user_id", "month", "tariff", "minutes_over", "gb_over", "messages_over"))


def plan_average_spend(spark: SparkSession, root: str) -> DataFrame:
    """Per plan: active subscribers billed and their mean monthly cost."""
    return B.plan_average_spend(_bills(spark, root), read_table(spark, root, "subscribers"))


def plan_overpayment(spark: SparkSession, root: str) -> DataFrame:
    """Per plan: active subscribers who paid more than the fee, mean cost and mean excess."""
    return B.plan_overpayment(_bills(spark, root), read_table(spark, root, "subscribers"))


def plan_usage_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per plan and month: billed subscribers, mean usage and how often allowances are exceeded."""
    return B.plan_usage_profile(_bills(spark, root), read_table(spark, root, "tariffs"))


def run_plan_fit_review(spark: SparkSession, root: str, out_path: str) -> dict[str, DataFrame]:
    """Write the plan review to a new folder ``out_path``; return it with the cost and possible saving of each plan."""
    subscribers, tariffs = read_table(spark, root, "subscribers"), read_table(spark, root, "tariffs")
    B.plan_fit(B.usage_wide(_records(spark, root)), subscribers, tariffs).write.parquet(out_path)
    review = spark.read.parquet(out_path)
    per_plan = review.groupBy("tariff").agg(
        F.count("*").alias("users"), F.sum("current_cost").alias("current_cost"), F.sum("saving").alias("saving"),
        F.count_if(F.col("tariff") != F.col("best_tariff")).alias("better_on_another_plan"))
    return {"review": review, "per_plan": per_plan}


def plan_fit_review(spark: SparkSession, root: str) -> DataFrame:
    """Per active subscriber, what their usage costs on their own plan and on the cheapest one."""
    return run_plan_fit_review(spark, root, fresh_dir(spark, "plan_fit"))["review"]


def peak_daily_call_usage(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest subscriber-day call totals in hours."""
    calls = read_table(spark, root, "calls")
    return B.peak_daily_usage(calls, "user_id", "call_date", "duration", k=10, scale=60.0, name="hours")


def usage_rule_violations(spark: SparkSession, root: str) -> DataFrame:
    """Zero-length calls and zero-traffic sessions with their shares of all records."""
    return B.zero_usage_rules(_records(spark, root), {"minutes": "calls", "mb": "mb"})


def _failing_records(spark: SparkSession, root: str) -> DataFrame:
    records = _records(spark, root).withColumn(
        "meter", F.when(F.col("meter") == "minutes", "calls").otherwise(F.col("meter")))
    return B.usage_quarantine(records, read_table(spark, root, "subscribers"))


def run_usage_validation(spark: SparkSession, root: str, out_path: str) -> dict[str, DataFrame]:
    """Write the failing usage records to ``quarantine``, and their number per meter and reason to ``counts``."""
    stored = store_tables({"quarantine": _failing_records(spark, root)}, out_path)
    counts = stored["quarantine"].groupBy("meter", "reason").agg(F.count("*").alias("records"))
    return stored | store_tables({"counts": counts}, out_path)


def usage_records_validation(spark: SparkSession, root: str) -> DataFrame:
    """Usage records failing a check against subscriber data, with the reason, as written to quarantine."""
    return run_usage_validation(spark, root, fresh_dir(spark, "usage_validation"))["quarantine"]


def run_subscriber_billing(spark: SparkSession, root: str, out_path: str) -> dict[str, DataFrame]:
    """Check the inputs, write the monthly bill table and derive the plan reports from it.

    Everything is written below ``out_path``: ``checks``, ``bills`` and the two
    plan reports, which read the stored bills, so usage is metered once.
    """
    subscribers = read_table(spark, root, "subscribers")
    stored = store_tables({"checks": subscriber_billing_checks(spark, root), "bills": _bills(spark, root)}, out_path)
    return stored | store_tables({"plan_average_spend": B.plan_average_spend(stored["bills"], subscribers),
                                  "plan_overpayment": B.plan_overpayment(stored["bills"], subscribers)}, out_path)


def subscriber_billing(spark: SparkSession, root: str) -> DataFrame:
    """Monthly bill per subscriber-month with usage: usage, plan and total cost."""
    bills = run_subscriber_billing(spark, root, fresh_dir(spark, "billing"))["bills"]
    return bills.select("user_id", "month", "tariff", "minutes", "mb", "messages", "cost")
