"""Jobs that write tables or keep state: reruns, restarts and upserts."""

import datetime
import tempfile

from pyspark.sql import functions as F

from vantage.plans.delivery import daily_active_users
from vantage.functions.stats import pooled_z
from vantage.operators import billing
from vantage.sources.ingest import SnapshotTable, ingest_shop_events, merge_by_key
from vantage.streaming import monitors


def _scratch():
    return tempfile.mkdtemp(prefix="vantage-job-")


def test_shop_ingest_rerun_is_idempotent(spark, sf001):
    out = f"{_scratch()}/events"
    first = ingest_shop_events(spark, f"{sf001}/shop_events.parquet", out).collect()[0]
    rows1 = spark.read.parquet(out).count()
    ingest_shop_events(spark, f"{sf001}/shop_events.parquet", out)
    assert spark.read.parquet(out).count() == rows1 == first.written_rows
    assert first.marker_rows > 0 and first.repeated_rows > 0


def test_shop_ingest_keeps_stored_events_of_a_late_file(spark):
    schema = "user_id string, event_dt string, event_name string, details string"
    load = lambda rows, name: spark.createDataFrame(rows, schema).withColumn("event_dt", F.to_timestamp_ntz("event_dt")).write.parquet(f"{root}/{name}")
    root = _scratch()
    load([("u1", "2025-12-01 10:00:00", "login", None), ("u2", "2025-12-01 11:00:00", "login", None)], "first")
    load([("u1", "2025-12-01 10:00:00", "login", None), ("u3", "2025-12-01 09:00:00", "login", None),
          ("u3", "2025-12-01 09:00:00", "login", None), ("u1", "2025-12-02 10:00:00", "login", None)], "late")
    ingest_shop_events(spark, f"{root}/first", f"{root}/out")
    counts = ingest_shop_events(spark, f"{root}/late", f"{root}/out").first()
    assert (counts.raw_rows, counts.repeated_rows, counts.written_rows) == (4, 1, 3)
    days = [str(r.event_date) for r in spark.read.parquet(f"{root}/out").collect()]
    assert sorted(days) == ["2025-12-01"] * 3 + ["2025-12-02"]


def test_usage_minutes_do_not_depend_on_row_order(spark):
    parts = [0.1] * 10 + [407.3, 0.7]
    for order in (parts, parts[::-1], sorted(parts)):
        rows = spark.createDataFrame([(1, "minutes", datetime.date(2025, 1, 2), x) for x in order],
                                     "user_id long, meter string, record_date date, amount double").coalesce(1)
        assert billing.monthly_usage(rows).first().amount == billing.usage_wide(rows).first().minutes == 409


def test_z_is_null_for_an_empty_test(spark):
    none = spark.sql("select 0L as n")
    assert none.select(pooled_z(F.col("n"), F.col("n"), F.col("n"), F.col("n"))).first()[0] is None


def test_merge_replaces_and_keeps(spark):
    old = spark.createDataFrame([("s1", 1), ("s2", 2)], "k string, v int")
    new = spark.createDataFrame([("s2", 20), ("s3", 3), ("s3", 3)], "k string, v int")
    got = {r.k: r.v for r in merge_by_key(old, new, "k").collect()}
    assert got == {"s1": 1, "s2": 20, "s3": 3}
    path = f"{_scratch()}/t"
    table = SnapshotTable(spark, path, "k")
    table.merge(old)
    table.merge(new)
    again = {r.k: r.v for r in table.merge(new).collect()}
    assert again == got
    # A new handle (as after a Spark driver restart) continues from the committed version.
    reopened = SnapshotTable(spark, path, "k")
    assert reopened.version == 3
    assert {r.k: r.v for r in reopened.current().collect()} == got


def test_streaming_dau_survives_restart_and_late_files(spark, sf001):
    # The source folder receives the delivery log in two files; the second holds
    # rows of earlier days (late arrivals) and repeats of rows already seen.
    log = spark.read.parquet(f"{sf001}/delivery_log.parquet")
    src = _scratch()
    first, second = log.randomSplit([0.6, 0.4], seed=5)
    first.write.parquet(f"{src}/delivery_log.parquet/part=1")
    state = _scratch()
    updates = monitors.daily_active_updates(
        spark.readStream.schema(log.schema).option("recursiveFileLookup", "true").parquet(f"{src}/delivery_log.parquet"))
    q = monitors.start_update_log(updates, f"{state}/table", f"{state}/ckpt")
    q.awaitTermination()
    second.unionByName(first.limit(50)).write.parquet(f"{src}/delivery_log.parquet/part=2")
    q = monitors.start_update_log(updates, f"{state}/table", f"{state}/ckpt")
    q.awaitTermination()
    q = monitors.start_update_log(updates, f"{state}/table", f"{state}/ckpt")
    q.awaitTermination()
    got = {r.log_date: r.dau for r in monitors.current_table(spark, f"{state}/table", ["log_date"], ["dau"]).collect()}
    want = {r.log_date: r.dau for r in daily_active_users(spark, sf001).collect()}
    assert got == want


def test_streaming_monthly_usage_equals_batch(spark, sf001):
    from vantage.plans.billing import usage_wide
    got = sorted(monitors.streaming_monthly_usage(spark, sf001).collect())
    want = sorted(usage_wide(spark, sf001).collect())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert (g.user_id, g.month, g.minutes, g.messages) == (w.user_id, w.month, w.minutes, w.messages)
        assert (g.mb is None and w.mb is None) or abs(g.mb - w.mb) < 1e-6


def test_streaming_arm_monitor_counts_copies_once(spark, sf001):
    got = {(r.session_date, r.test_group): (r.sessions, r.users)
           for r in monitors.streaming_arm_session_monitor(spark, sf001).collect()}
    s = spark.read.parquet(f"{sf001}/app_sessions.parquet").where(F.col("test_group").isNotNull())
    want = {(r.session_date, r.test_group): (r.s, r.u) for r in
            s.groupBy("session_date", "test_group").agg(F.count_distinct("session_id").alias("s"),
                                                         F.count_distinct("user_id").alias("u")).collect()}
    assert got == want


def test_streaming_shop_ingest_restarts_without_copies(spark, sf001):
    from pyspark.sql import functions as F

    from vantage.sources.ingest import clean_shop_events, stream_shop_events
    events = spark.read.parquet(f"{sf001}/shop_events.parquet")
    src, out, ckpt = _scratch(), f"{_scratch()}/events", f"{_scratch()}/ckpt"
    first, second = events.randomSplit([0.5, 0.5], seed=3)
    first.write.parquet(f"{src}/batch=1")
    stream_shop_events(spark, src, out, ckpt).awaitTermination()
    # The second delivery repeats some rows of the first and includes earlier days.
    second.unionByName(first.limit(40)).write.parquet(f"{src}/batch=2")
    stream_shop_events(spark, src, out, ckpt).awaitTermination()
    stream_shop_events(spark, src, out, ckpt).awaitTermination()
    got = spark.read.parquet(out).select("user_id", "event_dt", "event_name", "details",
                                         F.col("event_date").cast("date"))
    want = clean_shop_events(events)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_session_merge_has_one_row_per_session(spark, sf001):
    from pyspark.sql import functions as F

    from vantage.plans.ingest import session_extracts_merge
    got = session_extracts_merge(spark, sf001)
    src = spark.read.parquet(f"{sf001}/app_sessions.parquet").dropDuplicates()
    assert got.count() == got.select("session_id").distinct().count() == src.count()
    want = src.withColumn("period", F.when(F.col("test_group").isNull(), "history").otherwise("test"))
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_clear_stored_removes_only_folders_made_here(spark):
    from pathlib import Path

    from vantage.session import clear_stored, materialize
    keep = Path(_scratch()) / "keep.txt"
    keep.write_text("not made by the library")
    stored = materialize(spark.range(10), "probe")
    assert stored.count() == 10
    where = stored.inputFiles()[0].replace("file:", "")
    assert Path(where).exists()
    assert clear_stored(spark) >= 1
    assert not Path(where).exists() and keep.exists()


def test_streaming_dau_with_lateness_bound_matches_batch_when_rows_are_in_bound(spark, sf001):
    log = spark.read.parquet(f"{sf001}/delivery_log.parquet")
    src, state = _scratch(), _scratch()
    log.write.parquet(f"{src}/delivery_log.parquet")
    updates = monitors.daily_active_updates(
        spark.readStream.schema(log.schema).parquet(f"{src}/delivery_log.parquet"), allowed_lateness="3650 days")
    monitors.start_update_log(updates, f"{state}/table", f"{state}/ckpt").awaitTermination()
    got = {r.log_date: r.dau for r in monitors.current_table(spark, f"{state}/table", ["log_date"], ["dau"]).collect()}
    want = {r.log_date: r.dau for r in daily_active_users(spark, sf001).collect()}
    assert got == want
