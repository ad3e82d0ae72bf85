"""Previous-row lookups that stay balanced when one key holds most rows.

A window partitioned by the key (``lag() OVER (PARTITION BY user ORDER BY
ts)``) sends every row of a key to one task, so a single very active account
becomes one huge task.  ``previous_in_order`` instead range-partitions the
rows by (key, order columns) into equal-depth slices, so a hot key is spread
over many slices.  Within a slice the previous row comes from a window over
the slice; the first row of a slice takes the last row of the nearest
non-empty earlier slice, from a table with one row per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vantage.session import materialize


def previous_in_order(df: DataFrame, key: str, order_by: Sequence[str], carry: Sequence[str],
                      slices: int | None = None, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>`` for each ``carry`` column: its value on the previous row of the same key.

    Rows of a key are ordered by ``order_by`` ascending, which should make
    the order total (include a unique id).  The first row of a key gets nulls.
    """
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [key, *order_by]
    # The slice of each row is stored with it, so every later step sees the same slices.
    sliced = materialize(df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in cols])
                         .withColumn("_slice", F.spark_partition_id()), "slices")
    in_slice = Window.partitionBy("_slice").orderBy(*[F.col(c).asc_nulls_first() for c in cols])
    payload = F.struct(*[F.col(c) for c in [key, *carry]])
    ordering = F.struct(*[F.col(c) for c in cols])
    # One row per non-empty slice: its last row, and the last row of the slice before it.
    ends = sliced.groupBy("_slice").agg(F.max_by(payload, ordering).alias("_last"))
    before = ends.select("_slice", F.lag("_last").over(Window.orderBy("_slice")).alias("_edge"))
    prev = sliced.withColumn("_prev", F.lag(payload).over(in_slice)) \
        .join(F.broadcast(before), "_slice")
    # The edge row counts only when it belongs to the same key.
    candidate = F.coalesce(F.col("_prev"), F.col("_edge"))
    same_key = candidate[key].eqNullSafe(F.col(key))
    out = prev
    for c in carry:
        out = out.withColumn(f"{prefix}{c}", F.when(same_key, candidate[c]))
    return out.drop("_slice", "_prev", "_edge")


def furthest_stage(events: DataFrame, key: str, ts: str, stage: str, stages: int, slices: int | None = None) -> DataFrame:
    """How many of ``stages`` each key passed in order: ``key, stage``.

    ``stage`` numbers the events from 1.  A stage is passed at the first of its
    events at or after the time the stage before was passed, so an event counts
    only once the ones before it have happened; keys that never start aren't
    returned as having passed any (0).

    A slice of a key's events, read alone, tells for every stage it could start
    from which stage it ends at.  These answers are worked out for equal slices
    of the whole log and then chained per key, so a key with a large share of
    all events is spread over many tasks.
    """
    n = slices or int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = (events.select(F.col(key).alias("key"), F.col(ts).alias("ts"), F.col(stage).alias("stage"))
             .repartitionByRange(n, "key", "ts", "stage").withColumn("slice", F.spark_partition_id()))
    upto = Window.partitionBy("slice", "key").orderBy("ts", "stage").rowsBetween(Window.unboundedPreceding, 0)
    # from_s_k: whether stage k has been passed by this row if s was the last stage passed before the slice.
    for k in range(1, stages + 1):
        here = F.col("stage") == k
        found = found.select("*", *[F.max(here if s == k - 1 else here & F.col(f"from_{s}_{k - 1}")).over(upto).alias(f"from_{s}_{k}")
                                    for s in range(k)])
    passed = lambda s: sum([F.max(f"from_{s}_{k}").cast("int") for k in range(s + 1, stages + 1)], F.lit(s))
    ends = found.groupBy("key", "slice").agg(F.array(*[passed(s) for s in range(stages + 1)]).alias("ends"))
    chain = F.array_sort(F.collect_list(F.struct("slice", "ends")))
    return ends.groupBy(F.col("key").alias(key)).agg(F.aggregate(chain, F.lit(0), lambda at, part: part["ends"][at]).alias("stage"))


def visits(events: DataFrame, key: str, ts: str, pause: str, counts: dict[str, Column], slices: int | None = None) -> DataFrame:
    """Runs of a key's events in which none comes more than ``pause`` (``"30 minutes"``) after the one before.

    Returns ``key, visit_start, visit_end, events`` and, for each of ``counts``,
    the number of events for which its condition holds.  Rows equal in every
    column count once.

    The log is cut into equal slices in order of key and time, and visits are
    found in each.  Only a slice's first and last visit can go on in another
    slice, so these few are put together at the end; a key with a large share
    of all events or a visit of any length is spread over many tasks.
    """
    n = slices or int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [key, ts, *[c for c in events.columns if c not in (key, ts)]]
    ordered = Window.partitionBy("_slice").orderBy(*order)
    before = F.lag(F.struct(*order)).over(ordered)
    sliced = (events.repartitionByRange(n, *order).withColumn("_slice", F.spark_partition_id())
              .withColumn("_before", before).where(~F.col("_before").eqNullSafe(F.struct(*order))))
    begins = ~F.col(f"_before.{key}").eqNullSafe(F.col(key)) | (F.col(ts) > F.col(f"_before.{ts}") + F.expr(f"INTERVAL {pause}"))
    numbered = sliced.withColumn("_visit", F.sum(F.coalesce(begins, F.lit(True)).cast("int")).over(ordered))
    totals = ["events", *counts]
    found = numbered.groupBy("_slice", "_visit", key).agg(
        F.min(ts).alias("visit_start"), F.max(ts).alias("visit_end"), F.count("*").alias("events"),
        *[F.count_if(condition).alias(name) for name, condition in counts.items()])
    found = materialize(found.withColumn("_last", F.max("_visit").over(Window.partitionBy("_slice"))), "visits")

    at_edge = (F.col("_visit") == 1) | (F.col("_visit") == F.col("_last"))
    # At most two rows per slice, so one task can put them in order.
    in_order = Window.orderBy(key, "visit_start", "visit_end", "_slice")
    goes_on = F.lag(key).over(in_order).eqNullSafe(F.col(key)) & (
        F.col("visit_start") <= F.lag("visit_end").over(in_order) + F.expr(f"INTERVAL {pause}"))
    edges = (found.where(at_edge).withColumn("_new", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
             .withColumn("_visit", F.sum("_new").over(in_order)).groupBy("_visit", key)
             .agg(F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"), *[F.sum(c).alias(c) for c in totals]))
    columns = [key, "visit_start", "visit_end", *totals]
    return found.where(~at_edge).select(*columns).unionByName(edges.select(*columns))
