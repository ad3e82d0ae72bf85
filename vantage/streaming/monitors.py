"""Continuously maintained activity and usage tables.

Each monitor reads its source table as a file stream, keeps running
aggregates in Spark's state store and emits the changed keys of every
micro-batch (output mode ``update``).  The sink is an append-only update
log: batch ``n`` is written to ``<table>/batch_id=n`` with overwrite, so a
batch replayed after a failure replaces its own output instead of adding to
it, and the checkpoint makes the state itself exactly-once.  The current
table is the newest row per key across the log (``current_table``).

Distinct counts are kept exactly: a streaming ``dropDuplicates`` remembers
each (day, key) pair once, then a count per day runs on the survivors.
Without a watermark, late rows of any age update their day; the price is
state proportional to the distinct pairs.  ``allowed_lateness`` trades that
for bounded state where rows older than the watermark may be dropped.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vantage.operators.billing import allowances, exact_minutes, single_plans, usage_records
from vantage.session import fresh_dir
from vantage.sources.tables import SCHEMAS, read_table


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table read as a file stream (files are taken in arrival order)."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def _log_batches(table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")
    return write


def start_update_log(updates: DataFrame, table_path: str, checkpoint: str, available_now: bool = True,
                     name: str | None = None) -> StreamingQuery:
    """Run a streaming aggregate into an update log at ``table_path``."""
    writer = (updates.writeStream.outputMode("update").foreachBatch(_log_batches(table_path))
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_table(spark: SparkSession, table_path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The newest value of every key in an update log."""
    log = spark.read.parquet(table_path)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col("_v")[v].alias(v) for v in values])


def daily_active_updates(log: DataFrame, allowed_lateness: str | None = None) -> DataFrame:
    """Streaming distinct ordering users per log day."""
    orders = log.where(F.col("event") == "order").select("log_date", "user_id")
    if allowed_lateness:
        orders = (orders.withColumn("_ts", F.col("log_date").cast("timestamp"))
                  .withWatermark("_ts", allowed_lateness).dropDuplicates(["log_date", "user_id", "_ts"]))
    else:
        orders = orders.dropDuplicates(["log_date", "user_id"])
    return orders.groupBy("log_date").agg(F.count("*").alias("dau"))


def monthly_usage_updates(calls: DataFrame, internet: DataFrame, messages: DataFrame) -> DataFrame:
    """Streaming monthly sums of minutes and megabytes and message counts per user."""
    records = (calls.select("user_id", F.col("call_date").alias("d"), F.col("duration").alias("_min"),
                            F.lit(None).cast("double").alias("_mb"), F.lit(None).cast("int").alias("_msg"))
               .unionByName(internet.select("user_id", F.col("session_date").alias("d"),
                                            F.lit(None).cast("double").alias("_min"), F.col("mb_used").alias("_mb"),
                                            F.lit(None).cast("int").alias("_msg")))
               .unionByName(messages.select("user_id", F.col("message_date").alias("d"),
                                            F.lit(None).cast("double").alias("_min"),
                                            F.lit(None).cast("double").alias("_mb"), F.lit(1).alias("_msg"))))
    return (records.groupBy("user_id", F.trunc("d", "month").alias("month"))
            .agg(F.sum(F.col("_min").cast("decimal(18,6)")).alias("minutes_total"), F.sum("_mb").alias("mb"),
                 F.sum("_msg").cast("bigint").alias("messages")))


def allowance_updates(records: DataFrame, subscribers: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Streaming crossing day per subscriber, month and meter; null while usage is within the allowance.

    The state holds the total of each day of the month, so a late record counts
    on its own day and can move the crossing back.  Record ids are remembered,
    so a record that is delivered again changes nothing.
    """
    days = range(1, 32)
    amount, day = exact_minutes(F.col("amount")), F.dayofmonth("record_date")
    totals = (records.dropDuplicates(["meter", "id"])
              .groupBy("user_id", F.trunc("record_date", "month").alias("month"), "meter")
              .agg(*[F.sum(F.when(day == d, amount)).alias(f"day_{d}") for d in days]))
    plans = single_plans(subscribers).join(allowances(tariffs), "tariff").select("user_id", "meter", "allowance")
    # Walks through the days: the running total, and the first day on which it exceeded the allowance.
    start = F.struct(F.lit(0).cast("decimal(38,6)").alias("total"), F.lit(None).cast("int").alias("crossed"))

    def walk(at, step):
        total = (at["total"] + step["amount"]).cast("decimal(38,6)")
        return F.struct(total.alias("total"), F.coalesce(at["crossed"], F.when(total > F.col("allowance"), step["day"])).alias("crossed"))

    steps = F.array(*[F.struct(F.lit(d).alias("day"), F.coalesce(f"day_{d}", F.lit(0)).alias("amount")) for d in days])
    crossed = F.aggregate(steps, start, walk, lambda at: at["crossed"])
    return totals.join(plans, ["user_id", "meter"]).select(
        "user_id", "month", "meter", "allowance", F.date_add("month", crossed - 1).alias("crossed_on"))


def arm_session_updates(sessions: DataFrame) -> DataFrame:
    """Streaming distinct sessions and users per test day and arm (re-delivered rows count once)."""
    test = sessions.where(F.col("test_group").isNotNull())
    keyed = test.select("session_date", "test_group", F.explode(F.array(
        F.struct(F.lit("sessions").alias("kind"), F.col("session_id").alias("key")),
        F.struct(F.lit("users").alias("kind"), F.col("user_id").alias("key")))).alias("_k"))
    distinct = keyed.select("session_date", "test_group", "_k.kind", "_k.key").dropDuplicates()
    return distinct.groupBy("session_date", "test_group", "kind").agg(F.count("*").alias("n"))


def _run(spark: SparkSession, job: str, updates: DataFrame, state_dir: str | None):
    base = state_dir or fresh_dir(spark, job)
    query = start_update_log(updates, f"{base}/table", f"{base}/checkpoint", name=None)
    query.awaitTermination()
    return f"{base}/table"


def streaming_daily_active_users(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Daily active ordering users maintained from the delivery log stream."""
    table = _run(spark, "daily_active_users", daily_active_updates(table_stream(spark, root, "delivery_log")),
                 state_dir)
    return current_table(spark, table, ["log_date"], ["dau"])


def streaming_monthly_usage(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Per-user monthly usage maintained from the three usage record streams."""
    updates = monthly_usage_updates(table_stream(spark, root, "calls"),
                                    table_stream(spark, root, "internet_sessions"),
                                    table_stream(spark, root, "text_messages"))
    table = _run(spark, "monthly_usage", updates, state_dir)
    cur = current_table(spark, table, ["user_id", "month"], ["minutes_total", "mb", "messages"])
    return cur.select("user_id", "month", F.ceil("minutes_total").cast("bigint").alias("minutes"), "mb", "messages")


def streaming_allowance_alerts(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Subscriber-months that passed a plan allowance, with the day it happened, kept from the usage record streams."""
    records = usage_records(*[table_stream(spark, root, t) for t in ("calls", "internet_sessions", "text_messages")])
    updates = allowance_updates(records, read_table(spark, root, "subscribers"), read_table(spark, root, "tariffs"))
    table = _run(spark, "allowance_alerts", updates, state_dir)
    alerts = current_table(spark, table, ["user_id", "month", "meter"], ["allowance", "crossed_on"])
    return alerts.where(F.col("crossed_on").isNotNull())


def streaming_arm_session_monitor(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Daily sessions and users per app-test arm maintained from the session stream."""
    table = _run(spark, "arm_session_monitor", arm_session_updates(table_stream(spark, root, "app_sessions")),
                 state_dir)
    cur = current_table(spark, table, ["session_date", "test_group", "kind"], ["n"])
    return (cur.groupBy("session_date", "test_group")
            .agg(F.max(F.when(F.col("kind") == "sessions", F.col("n"))).cast("bigint").alias("sessions"),
                 F.max(F.when(F.col("kind") == "users", F.col("n"))).cast("bigint").alias("users")))
