"""Usage metering and plan billing for telecom subscribers.

Usage arrives as three record tables (calls, internet sessions, messages).
They are tagged and unioned into one narrow record stream so that a single
shuffle on (user, month) meters all services at once, instead of three
aggregates joined back together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vantage.functions.calendar import month_start

METERS = ("minutes", "mb", "messages")


def usage_records(calls: DataFrame, internet: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per usage record: meter, id, user_id, record_date, amount.

    ``amount`` is minutes for calls, megabytes for internet and 1 per message.
    """
    return (calls.select(F.lit("minutes").alias("meter"), "id", "user_id",
                         F.col("call_date").alias("record_date"), F.col("duration").alias("amount"))
            .unionByName(internet.select(F.lit("mb").alias("meter"), "id", "user_id",
                                         F.col("session_date").alias("record_date"),
                                         F.col("mb_used").alias("amount")))
            .unionByName(messages.select(F.lit("messages").alias("meter"), "id", "user_id",
                                         F.col("message_date").alias("record_date"),
                                         F.lit(1.0).alias("amount"))))


def exact_minutes(amount: Column) -> Column:
    """Minutes as decimals, whose sum doesn't depend on row order and so rounds up to the same whole minute."""
    return amount.cast("decimal(18,6)")


def monthly_usage(records: DataFrame) -> DataFrame:
    """Per (meter, user_id, month): ceil of summed minutes, summed MB or message count.

    The monthly minute total is rounded up as a whole, not call by call.
    """
    agg = (records.groupBy("meter", "user_id", month_start(F.col("record_date")).alias("month"))
           .agg(F.sum("amount").alias("_s"), F.sum(exact_minutes(F.col("amount"))).alias("_minutes")))
    return agg.select("meter", "user_id", "month",
                      F.when(F.col("meter") == "minutes", F.ceil("_minutes").cast("double"))
                      .otherwise(F.col("_s")).alias("amount"))


def usage_wide(records: DataFrame) -> DataFrame:
    """One row per (user_id, month) with any record; an unused service stays null."""
    meter = F.col("meter")
    return (records.groupBy("user_id", month_start(F.col("record_date")).alias("month"))
            .agg(F.ceil(F.sum(F.when(meter == "minutes", exact_minutes(F.col("amount"))))).cast("bigint").alias("minutes"),
                 F.sum(F.when(meter == "mb", F.col("amount"))).alias("mb"),
                 F.sum(F.when(meter == "messages", F.lit(1))).cast("bigint").alias("messages")))


def activity_months(wide: DataFrame) -> DataFrame:
    """Subscriber-months with positive usage of any service."""
    return (wide.where((F.col("minutes") > 0) | (F.col("mb") > 0) | (F.col("messages") >= 1))
            .select("user_id", "month"))


def multi_valued_keys(df: DataFrame, key: str, attr: str, count_name: str = "plans") -> DataFrame:
    """Keys carrying more than one distinct non-null ``attr``, with their row counts."""
    return (df.groupBy(key).agg(F.count_distinct(attr).alias(count_name), F.count("*").alias("rows"))
            .where(F.col(count_name) > 1))


def subscriber_plans(subscribers: DataFrame) -> DataFrame:
    """One row per subscriber with their single plan (null when none).

    Subscribers listed with two different plans are left out: their bill
    would be ambiguous.
    """
    return (subscribers.groupBy("user_id")
            .agg(F.count_distinct("tariff").alias("_plans"), F.max("tariff").alias("tariff"))
            .where(F.col("_plans") <= 1).select("user_id", "tariff"))


def single_plans(subscribers: DataFrame) -> DataFrame:
    """``user_id, tariff, churned`` of subscribers with exactly one plan on file."""
    return (subscribers.groupBy("user_id")
            .agg(F.min("tariff").alias("tariff"), F.max("tariff").alias("_last"), F.max("churn_date").isNotNull().alias("churned"))
            .where("tariff = _last").drop("_last"))


def allowances(tariffs: DataFrame) -> DataFrame:
    """What each plan includes per month: ``tariff, meter, allowance``."""
    included = {"minutes": "minutes_included", "mb": "mb_per_month_included", "messages": "messages_included"}
    return (tariffs.select(F.col("tariff_name").alias("tariff"), *[F.col(c).cast("bigint").alias(m) for m, c in included.items()])
            .unpivot(["tariff"], list(included), "meter", "allowance"))


def plan_fit(wide: DataFrame, subscribers: DataFrame, tariffs: DataFrame) -> DataFrame:
    """What each active subscriber's usage costs on their own plan and on the cheapest one.

    The metered months are priced once per plan.  Costs that agree to a
    millionth count as equal; then the own plan wins, then the first name.
    """
    known = tariffs.select(F.col("tariff_name").alias("own"))
    users = single_plans(subscribers).where(~F.col("churned")).select("user_id", F.col("tariff").alias("own")).join(known, "own")
    names = tariffs.select(F.array_sort(F.collect_set("tariff_name"))).scalar()
    bills = monthly_bill(wide, users.select("user_id", F.explode(names).alias("tariff")), tariffs)
    costs = bills.groupBy("user_id", "tariff").agg(F.sum("cost").alias("cost"), F.count("*").alias("months")).join(users, "user_id")
    own = F.col("tariff") == F.col("own")
    best = costs.groupBy("user_id", "own", "months").agg(
        F.max(F.when(own, F.col("cost"))).alias("current_cost"),
        F.min_by(F.struct("tariff", "cost"), F.struct(F.round("cost", 6), ~own, F.col("tariff"))).alias("best"))
    saving = F.when(F.col("best.tariff") == F.col("own"), F.lit(0.0)).otherwise(F.greatest(F.col("current_cost") - F.col("best.cost"), F.lit(0.0)))
    return best.select("user_id", F.col("own").alias("tariff"), "months", "current_cost", F.col("best.tariff").alias("best_tariff"),
                       F.col("best.cost").alias("best_cost"), saving.alias("saving"))


def active_share(subscribers: DataFrame) -> DataFrame:
    """Rows, churned rows and ``1 - churned / rows`` over all subscriber rows."""
    return (subscribers.agg(F.count("*").alias("rows"), F.count("churn_date").alias("churned"))
            .withColumn("active_share", 1 - F.try_divide(F.col("churned"), F.col("rows"))))


def monthly_bill(wide: DataFrame, plans: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Overage and cost per subscriber-month.

    Overage is usage above the allowance (0 when not above or unused); extra
    megabytes are billed as fractional gigabytes (MB / 1024).  Cost is the
    monthly fee plus each overage times its unit price, null when the plan is
    unknown.
    """
    terms = tariffs.select(
        F.col("tariff_name").alias("tariff"), "minutes_included", "mb_per_month_included",
        "messages_included",
        *[F.col(c).cast("double").alias(c) for c in
          ("rub_monthly_fee", "rub_per_minute", "rub_per_gb", "rub_per_message")])
    billed = wide.join(plans, "user_id").join(terms, "tariff", "left")

    def over(used, included):
        return F.when(F.col(used) > F.col(included), F.col(used) - F.col(included)).otherwise(F.lit(0))

    billed = billed.select(
        "user_id", "month", "tariff", "minutes", "mb", "messages", "rub_monthly_fee",
        F.when(F.col("minutes_included").isNotNull(), over("minutes", "minutes_included")).cast("bigint")
        .alias("minutes_over"),
        F.when(F.col("mb_per_month_included").isNotNull(), over("mb", "mb_per_month_included") / 1024.0)
        .alias("gb_over"),
        F.when(F.col("messages_included").isNotNull(), over("messages", "messages_included")).cast("bigint")
        .alias("messages_over"),
        "rub_per_minute", "rub_per_gb", "rub_per_message")
    cost = (F.col("rub_monthly_fee") + F.col("minutes_over") * F.col("rub_per_minute")
            + F.col("gb_over") * F.col("rub_per_gb") + F.col("messages_over") * F.col("rub_per_message"))
    return billed.withColumn("cost", cost).drop("rub_per_minute", "rub_per_gb", "rub_per_message")


def plan_usage_profile(bills: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Per plan and month: billed subscribers, mean usage and the share of bills above each allowance.

    Unused services count as zero usage in the means.
    """
    terms = tariffs.select(F.col("tariff_name").alias("tariff"), "minutes_included", "mb_per_month_included",
                           "messages_included")
    rows = bills.where(F.col("rub_monthly_fee").isNotNull()).join(F.broadcast(terms), "tariff")
    zero = F.lit(0)
    return (rows.groupBy("tariff", "month")
            .agg(F.count_distinct("user_id").alias("subscribers"),
                 F.avg(F.coalesce("minutes", zero)).alias("mean_minutes"),
                 F.avg(F.coalesce("mb", zero)).alias("mean_mb"),
                 F.avg(F.coalesce("messages", zero)).alias("mean_messages"),
                 F.avg((F.col("minutes_over") > 0).cast("int")).alias("over_minutes_share"),
                 F.avg((F.col("gb_over") > 0).cast("int")).alias("over_mb_share"),
                 F.avg((F.col("messages_over") > 0).cast("int")).alias("over_messages_share")))


def _active_bills(bills: DataFrame, subscribers: DataFrame) -> DataFrame:
    churned = subscribers.where(F.col("churn_date").isNotNull()).select("user_id")
    return bills.where(F.col("cost").isNotNull()).join(churned, "user_id", "left_anti")


def plan_average_spend(bills: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Per plan: active subscribers billed and their mean monthly cost."""
    return (_active_bills(bills, subscribers).groupBy("tariff")
            .agg(F.count_distinct("user_id").alias("users"), F.avg("cost").alias("avg_cost")))


def plan_overpayment(bills: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Per plan: active subscribers paying above the fee, mean cost and mean excess in those months."""
    over = _active_bills(bills, subscribers).where(F.col("cost") > F.col("rub_monthly_fee"))
    return (over.groupBy("tariff")
            .agg(F.count_distinct("user_id").alias("users"), F.avg("cost").alias("avg_cost"),
                 F.avg(F.col("cost") - F.col("rub_monthly_fee")).alias("overcost")))


def peak_daily_usage(records: DataFrame, user: str, day: str, value: str, k: int = 10,
                     scale: float = 1.0, name: str = "total") -> DataFrame:
    """The ``k`` largest user-day totals (divided by ``scale``), ranked 1..k.

    Ties go to the smaller user, then the earlier day.  Spark plans the
    ordered limit as a top-k per partition, so only k rows per task move.
    """
    daily = records.groupBy(user, day).agg((F.sum(value) / scale).alias(name))
    order = [F.col(name).desc_nulls_last(), F.col(user).asc(), F.col(day).asc()]
    top = daily.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), user, day, name)


def zero_usage_rules(records: DataFrame, meter_names: dict[str, str]) -> DataFrame:
    """Per meter: records, zero-valued and negative records and the zero share of all records."""
    return (records.where(F.col("meter").isin(list(meter_names)))
            .groupBy("meter")
            .agg(F.count("*").alias("records"), F.count_if(F.col("amount") == 0).alias("zero_records"),
                 F.count_if(F.col("amount") < 0).alias("negative_records"))
            .withColumn("zero_share", F.col("zero_records") / F.col("records"))
            .replace(meter_names, subset=["meter"]))


def usage_quarantine(records: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Usage records that fail a check against subscriber data, with the first failing rule.

    Rules in order: unknown_user, before_registration, after_churn,
    negative_amount.  Subscriber data is reduced to one row per user first.
    """
    bounds = (subscribers.groupBy("user_id")
              .agg(F.min("reg_date").alias("_reg"), F.max("churn_date").alias("_churn"))
              .withColumn("_known", F.lit(True)))
    checked = records.join(bounds, "user_id", "left")
    reason = (F.when(F.col("_known").isNull(), "unknown_user")
              .when(F.col("record_date") < F.col("_reg"), "before_registration")
              .when(F.col("record_date") > F.col("_churn"), "after_churn")
              .when(F.col("amount") < 0, "negative_amount"))
    return (checked.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("meter", "id", "user_id", "record_date", "reason"))
