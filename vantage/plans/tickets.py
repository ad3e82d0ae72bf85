"""Ticket-order preparation and the seasonal ticket reports.

``prepared_orders`` is the cleaned order table every report reads: orders
joined to their catalogue event, currency normalised, revenue outliers
trimmed per currency, copies removed, tenge revenue converted to roubles and
calendar fields added.  ``run_ticket_preparation`` writes it once so the
reports can share it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vantage.functions.calendar import month_name, weekday_index
from vantage.functions.text import normalize_text, strip_text
from vantage.operators import quality as Q
from vantage.operators.cleaning import calendar_features, convert_currency, dedup_keep_smallest
from vantage.operators.experiments import covariate_shares
from vantage.operators.joins import join_group_stats
from vantage.operators.metrics import report_rows, top_k
from vantage.operators.quantiles import approx_quantiles, linear_quantiles, mann_whitney
from vantage.operators.sequence import previous_in_order
from vantage.session import fresh_dir, materialize, store_tables
from vantage.sources.tables import read_table

CURRENCIES = ["rub", "kzt"]
BASE_CURRENCY = "rub"
SEASONS = ["winter", "spring", "summer", "autumn"]

ORDER_COLUMNS = ["order_id", "user_id", "created_dt_msk", "created_ts_msk", "event_id", "cinema_circuit",
                 "age_limit", "currency_code", "device_type_canonical", "revenue", "service_name",
                 "tickets_count", "total", "days_since_prev"]
PREPARED_COLUMNS = ["order_id", "user_id", "created_dt_msk", "created_ts_msk", "event_id", "currency_code",
                    "device_type_canonical", "age_limit", "service_name", "tickets_count", "revenue",
                    "days_since_prev", "revenue_rub", "one_ticket_revenue_rub", "event_type_main",
                    "region_name", "month", "season"]


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ticket_orders")


def _currency(df: DataFrame) -> DataFrame:
    return df.withColumn("currency_code", normalize_text("currency_code"))


def _revenue_rule(df: DataFrame) -> tuple[DataFrame, object]:
    """Rows eligible for the per-currency p99 and the condition that keeps a row.

    Roubles: the limit is taken over all rouble rows, then negatives drop.
    Tenge: non-positive revenue drops first, the limit is taken over the rest.
    """
    cur, rev = F.col("currency_code"), F.col("revenue")
    eligible = (cur == "rub") | ((cur == "kzt") & (rev > 0))
    keep = ((cur == "rub") & (rev >= 0)) | ((cur == "kzt") & (rev > 0))
    return df.where(eligible), keep


def _trim_revenue(df: DataFrame) -> DataFrame:
    base, keep = _revenue_rule(df)
    # Only the listed currencies remain, so the groups are few and fixed.
    limits = linear_quantiles(base, "revenue", [0.99], ["currency_code"], ["_p99"], few_groups=True)
    # One row per kept currency (two at most), so the limits are broadcast.
    return (base.join(F.broadcast(limits), "currency_code")
            .where((F.col("revenue") <= F.col("_p99")) & keep).drop("_p99"))


def prepared_orders(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned and enriched ticket order table (see module docstring)."""
    events = read_table(spark, root, "ticket_events").select("event_id", "event_type_main", "region_name")
    with_event = _orders(spark, root).join(events, "event_id")
    in_currency = _currency(with_event).where(F.col("currency_code").isin(CURRENCIES))
    trimmed = _trim_revenue(in_currency)
    unique = dedup_keep_smallest(trimmed.select(*ORDER_COLUMNS, "event_type_main", "region_name"), "order_id")
    converted = convert_currency(unique, read_table(spark, root, "fx_rates"), "revenue", "currency_code",
                                 "created_dt_msk", BASE_CURRENCY, "revenue_rub")
    enriched = calendar_features(
        converted.withColumn("one_ticket_revenue_rub",
                             F.try_divide(F.col("revenue_rub"), F.col("tickets_count").cast("double"))),
        "created_dt_msk")
    return enriched.select(*PREPARED_COLUMNS)


def cleaning_row_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows kept after each preparation step.

    The first four steps are row filters, so they are counted as cumulative
    flags in a single aggregate; only the copy removal needs its own count.
    """
    events = read_table(spark, root, "ticket_events").select("event_id", F.lit(True).alias("_cat"))
    flagged = _currency(_orders(spark, root)).join(events, "event_id", "left")
    in_cat = F.col("_cat").isNotNull()
    in_cur = in_cat & F.col("currency_code").isin(CURRENCIES)
    base, keep = _revenue_rule(flagged.where(in_cur))
    limits = linear_quantiles(base, "revenue", [0.99], ["currency_code"], ["_p99"], few_groups=True)
    checked = flagged.join(F.broadcast(limits), "currency_code", "left")
    kept = in_cur & keep & (F.col("revenue") <= F.col("_p99"))
    counts = checked.agg(F.count("*").alias("input"), F.count_if(in_cat).alias("catalogue_join"),
                         F.count_if(in_cur).alias("currency_filter"),
                         F.count_if(F.coalesce(kept, F.lit(False))).alias("revenue_trim"))
    dedup = (checked.where(kept).select(*[c for c in ORDER_COLUMNS if c != "order_id"]).distinct()
             .select(F.count("*")).scalar())
    wide = counts.withColumn("dedup", dedup)
    steps = ["input", "catalogue_join", "currency_filter", "revenue_trim", "dedup"]
    parts = ", ".join(f"{i + 1}, '{s}', `{s}`" for i, s in enumerate(steps))
    long = wide.selectExpr(f"stack({len(steps)}, {parts}) as (step_order, step, rows_after)")
    prev = F.lag("rows_after").over(Window.orderBy("step_order"))
    return long.select(F.col("step_order").cast("int"), "step", F.col("rows_after").cast("bigint"),
                       F.coalesce(prev - F.col("rows_after"), F.lit(0)).cast("bigint").alias("removed"))


def run_ticket_preparation(spark: SparkSession, root: str, out_path: str) -> dict[str, DataFrame]:
    """Write the prepared order table and the rows removed by each cleaning step below ``out_path``."""
    return store_tables({"prepared": prepared_orders(spark, root), "row_audit": cleaning_row_audit(spark, root)}, out_path)


def ticket_orders_preparation(spark: SparkSession, root: str) -> DataFrame:
    """The prepared ticket order table, written together with its row audit."""
    return run_ticket_preparation(spark, root, fresh_dir(spark, "ticket_orders"))["prepared"]


# ---------------------------------------------------------------- reports over prepared orders

def _stored_prepared(spark: SparkSession, root: str, prepared: DataFrame | None) -> DataFrame:
    """The prepared table for a report that reads it more than once: stored once unless given."""
    return prepared if prepared is not None else materialize(prepared_orders(spark, root), "prepared_orders")


def monthly_ticket_volume(spark: SparkSession, root: str, prepared: DataFrame | None = None) -> DataFrame:
    """Prepared orders per calendar month with the English month name."""
    p = prepared if prepared is not None else prepared_orders(spark, root)
    return (p.groupBy("month").agg(F.count("*").alias("orders"))
            .select(F.col("month").cast("int"), month_name(F.col("month")).alias("month_name"), "orders"))


def season_segment_mix(spark: SparkSession, root: str, prepared: DataFrame | None = None) -> DataFrame:
    """Share of each season's orders by event type, device and age limit, seasons as columns."""
    p = _stored_prepared(spark, root, prepared)
    dims = ["event_type_main", "device_type_canonical", "age_limit"]
    long = (p.select("season", *[F.col(d).cast("string").alias(d) for d in dims])
            .unpivot(["season"], dims, "dimension", "segment").where(F.col("segment").isNotNull()))
    counts = long.groupBy("dimension", "segment", "season").agg(F.count("*").alias("_n"))
    # The denominator has one row per season (four at most).
    totals = (p.where(F.col("event_type_main").isNotNull()).groupBy("season")
              .agg(F.count("*").alias("_total")))
    shares = counts.join(F.broadcast(totals), "season", "left") \
        .withColumn("_share", F.try_divide(F.col("_n"), F.col("_total")))
    return (shares.groupBy("dimension", "segment").pivot("season", SEASONS).agg(F.first("_share"))
            .select("dimension", "segment", *[F.col(s).cast("double") for s in SEASONS]))


def ticket_currency_monthly_revenue(spark: SparkSession, root: str, prepared: DataFrame | None = None) -> DataFrame:
    """Per currency and month: prepared orders, revenue as paid, revenue in roubles and orders without a rate."""
    p = prepared if prepared is not None else prepared_orders(spark, root)
    return (p.groupBy("currency_code", "month")
            .agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue"),
                 F.sum("revenue_rub").alias("revenue_rub"),
                 F.count_if(F.col("revenue_rub").isNull()).alias("orders_without_rate")))


def season_ticket_price_change(spark: SparkSession, root: str, prepared: DataFrame | None = None) -> DataFrame:
    """Mean one-ticket revenue per event type in summer and autumn and its percent change."""
    p = prepared if prepared is not None else prepared_orders(spark, root)
    v = F.col("one_ticket_revenue_rub")
    agg = (p.where(F.col("event_type_main").isNotNull()).groupBy("event_type_main")
           .agg(F.avg(F.when(F.col("season") == "summer", v)).alias("summer_mean"),
                F.avg(F.when(F.col("season") == "autumn", v)).alias("autumn_mean")))
    change = F.when(F.col("summer_mean") != 0,
                    (F.col("autumn_mean") - F.col("summer_mean")) / F.col("summer_mean") * 100)
    return agg.withColumn("change_pct", change)


def _autumn(p: DataFrame) -> DataFrame:
    return p.where(F.col("season") == "autumn")


def daily_ticket_activity(spark: SparkSession, root: str, prepared: DataFrame | None = None) -> DataFrame:
    """Autumn orders, buyers, orders per buyer and mean one-ticket revenue per day."""
    p = prepared if prepared is not None else prepared_orders(spark, root)
    return (_autumn(p).groupBy("created_dt_msk")
            .agg(F.count("*").alias("orders"), F.count_distinct("user_id").alias("dau"),
                 F.avg("one_ticket_revenue_rub").alias("mean_one_ticket"))
            .withColumn("orders_per_user", F.col("orders") / F.col("dau"))
            .select("created_dt_msk", "orders", "dau", "orders_per_user", "mean_one_ticket"))


def weekday_ticket_profile(spark: SparkSession, root: str, prepared: DataFrame | None = None) -> DataFrame:
    """Unweighted means of the daily autumn metrics by weekday and by weekday against weekend."""
    daily = materialize(daily_ticket_activity(spark, root, prepared), "daily_tickets") \
        .withColumn("_wd", weekday_index(F.col("created_dt_msk")))
    metrics = ["orders", "dau", "orders_per_user", "mean_one_ticket"]
    means = [F.avg(m).cast("double").alias(m) for m in metrics]
    labels = F.element_at(F.array(*[F.lit(x) for x in ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]]),
                          F.col("_wd") + 1)
    by_day = (daily.groupBy("_wd").agg(*means)
              .select(F.lit("weekday").alias("grain"), labels.alias("label"),
                      F.col("_wd").cast("int").alias("weekday_index"), *metrics))
    day_type = F.when(F.col("_wd") >= 5, 1).otherwise(0)
    by_type = (daily.groupBy(day_type.alias("_t")).agg(*means)
               .select(F.lit("day_type").alias("grain"),
                       F.when(F.col("_t") == 1, "weekend").otherwise("weekday").alias("label"),
                       F.col("_t").cast("int").alias("weekday_index"), *metrics))
    return by_day.unionByName(by_type)


def region_leaderboard(spark: SparkSession, root: str, prepared: DataFrame | None = None) -> DataFrame:
    """Top ten regions by orders with distinct events and shares of all regions."""
    p = prepared if prepared is not None else prepared_orders(spark, root)
    per = materialize(p.groupBy(strip_text("region_name").alias("region_name"))
                      .agg(F.count_distinct("event_id").alias("events"), F.count("*").alias("orders")), "regions")
    # Both totals come from the per-region table in one scalar subquery.
    totals = per.select(F.struct(F.sum("events").alias("events"), F.sum("orders").alias("orders"))).scalar()
    shares = (per.withColumn("_t", totals)
              .withColumn("event_share", F.col("events") / F.col("_t.events"))
              .withColumn("order_share", F.col("orders") / F.col("_t.orders")).drop("_t"))
    return top_k(shares, "orders", ["region_name"], 10)


def partner_leaderboard(spark: SparkSession, root: str, prepared: DataFrame | None = None) -> DataFrame:
    """Top ten ticket operators by orders with rouble revenue and its share within the ten."""
    p = prepared if prepared is not None else prepared_orders(spark, root)
    per = (p.groupBy("service_name")
           .agg(F.count_distinct("event_id").alias("events"), F.count("*").alias("orders"),
                F.coalesce(F.sum("revenue_rub"), F.lit(0.0)).alias("revenue_rub")))
    top = top_k(per, "orders", ["service_name"], 10)
    return top.withColumn("revenue_share",
                          F.col("revenue_rub") / F.sum("revenue_rub").over(Window.partitionBy()))


def user_order_frequency(spark: SparkSession, root: str, prepared: DataFrame | None = None) -> DataFrame:
    """Orders and mean given days between orders per device and buyer."""
    p = prepared if prepared is not None else prepared_orders(spark, root)
    return (p.groupBy("device_type_canonical", "user_id")
            .agg(F.count("*").alias("orders"), F.avg("days_since_prev").alias("mean_days_between")))


def _single_device_autumn(p: DataFrame) -> DataFrame:
    autumn = _autumn(p)
    single = (autumn.groupBy("user_id").agg(F.count_distinct("device_type_canonical").alias("_d"))
              .where(F.col("_d") == 1).select("user_id"))
    return autumn.join(single, "user_id", "left_semi")


def device_orders_test(spark: SparkSession, root: str, prepared: DataFrame | None = None) -> DataFrame:
    """One-sided Mann-Whitney tests: do mobile buyers order more often and wait longer than desktop ones?"""
    p = _stored_prepared(spark, root, prepared)
    users = (_single_device_autumn(p).groupBy("user_id", "device_type_canonical")
             .agg(F.count("*").cast("double").alias("orders_per_user"),
                  F.avg("days_since_prev").alias("mean_days_between"))
             .where(F.col("device_type_canonical").isin("mobile", "desktop"))
             .withColumn("_mobile", F.col("device_type_canonical") == "mobile"))
    # Both metrics are ranked in one grouped pass.
    long = (users.unpivot(["user_id", "_mobile"], ["orders_per_user", "mean_days_between"], "metric", "value")
            .where(F.col("value").isNotNull()))
    t = mann_whitney(long, "value", "_mobile", "greater", by=["metric"])
    return t.select("metric", F.col("n1").alias("n_mobile"), F.col("n2").alias("n_desktop"),
                    F.col("u").alias("u_statistic"), "p_value", (F.col("p_value") <= 0.05).alias("reject"))


def ticket_device_balance(spark: SparkSession, root: str, prepared: DataFrame | None = None) -> DataFrame:
    """Buyers and percent of buyers per event type and age limit in each device group."""
    p = _stored_prepared(spark, root, prepared)
    single = materialize(_single_device_autumn(p), "single_device_buyers")
    return covariate_shares(single, "device_type_canonical", "user_id",
                            {"event_type_main": F.col("event_type_main"),
                             "age_limit": F.col("age_limit").cast("string")},
                            fill_missing=True)


def ticket_seasonality(spark: SparkSession, root: str, prepared_path: str | None = None) -> DataFrame:
    """The whole seasonal ticket report as long rows (report, key, metric, value).

    The prepared order table is written once (below the checkpoint folder
    unless a path is given) and every section reads the stored copy, so the
    cleaning runs once and the report's lineage starts at that table.
    """
    path = prepared_path or f"{fresh_dir(spark, 'prepared_orders')}/table"
    p = run_ticket_preparation(spark, root, path)["prepared"]
    parts = [
        report_rows(monthly_ticket_volume(spark, root, p), "monthly_volume", ["month", "month_name"], ["orders"]),
        report_rows(season_segment_mix(spark, root, p), "season_mix", ["dimension", "segment"], SEASONS),
        report_rows(season_ticket_price_change(spark, root, p), "price_change", ["event_type_main"],
                    ["summer_mean", "autumn_mean", "change_pct"]),
        report_rows(daily_ticket_activity(spark, root, p), "daily_activity", ["created_dt_msk"],
                    ["orders", "dau", "orders_per_user", "mean_one_ticket"]),
        report_rows(weekday_ticket_profile(spark, root, p), "weekday_profile", ["grain", "label"],
                    ["orders", "dau", "orders_per_user", "mean_one_ticket"]),
        report_rows(region_leaderboard(spark, root, p), "region_leaderboard", ["rank", "region_name"],
                    ["events", "orders", "event_share", "order_share"]),
        report_rows(partner_leaderboard(spark, root, p), "partner_leaderboard", ["rank", "service_name"],
                    ["events", "orders", "revenue_rub", "revenue_share"]),
        report_rows(user_order_frequency(spark, root, p).groupBy("device_type_canonical")
                    .agg(F.count("*").alias("buyers"), F.avg("orders").alias("mean_orders"),
                         F.avg("mean_days_between").alias("mean_days_between")),
                    "buyer_frequency", ["device_type_canonical"], ["buyers", "mean_orders", "mean_days_between"]),
        report_rows(ticket_device_balance(spark, root, p), "device_balance",
                    ["device_type_canonical", "covariate", "value"], ["users", "pct"]),
        report_rows(device_orders_test(spark, root, p), "device_test", ["metric"],
                    ["n_mobile", "n_desktop", "u_statistic", "p_value"]),
    ]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- checks on the raw orders

def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Type, position, row count and non-null count of every raw order column."""
    return Q.column_profile(_orders(spark, root))


def numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of revenue and ticket counts per normalised currency."""
    o = _orders(spark, root).select(normalize_text("currency_code").alias("currency"), "revenue", "tickets_count")
    return Q.numeric_summary(o, ["revenue", "tickets_count"], ["currency"])


def categorical_domains(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values of the categorical order columns with their frequencies."""
    cols = ["cinema_circuit", "currency_code", "device_type_canonical", "service_name", "age_limit"]
    return Q.domain_values(_orders(spark, root), cols)


def _by_currency(spark: SparkSession, root: str) -> DataFrame:
    return _orders(spark, root).withColumn("currency", normalize_text("currency_code"))


def revenue_rule_violations(spark: SparkSession, root: str) -> DataFrame:
    """Zero and negative revenue per currency: counts, shares and the negative sum."""
    return Q.rule_violations(_by_currency(spark, root), "revenue", ["currency"])


def revenue_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, whiskers and outlier count of revenue per currency."""
    return Q.box_stats(_by_currency(spark, root), "revenue", ["currency"]).select(
        "currency", "rows", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers")


def revenue_iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Orders with revenue above the upper interquartile fence of their currency."""
    o = _by_currency(spark, root)
    fences = Q.iqr_fences(o, "revenue", ["currency"])
    return (join_group_stats(o, fences, ["currency"]).where(F.col("revenue") > F.col("upper_fence"))
            .select("order_id", "currency", "revenue", "lower_fence", "upper_fence"))


def revenue_percentile_of_score(spark: SparkSession, root: str) -> DataFrame:
    """Percentile rank of 0, 1, 100 and 1000 within rouble revenue."""
    rub = _by_currency(spark, root).where(F.col("currency") == "rub")
    return Q.percentile_of_score(rub, "revenue", [0.0, 1.0, 100.0, 1000.0])


def approx_revenue_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles and 99th percentile of revenue per currency with bounded rank error."""
    return approx_quantiles(_by_currency(spark, root), "revenue", [0.25, 0.5, 0.75, 0.99], ["currency"],
                            accuracy=10000)


def recomputed_order_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days since each buyer's previous order recomputed from order times, against the given gap.

    The previous order is found with balanced range slices rather than one
    window per buyer, so a very active account does not become one task.
    """
    o = _orders(spark, root).select("order_id", "user_id", "created_ts_msk", "days_since_prev")
    prev = previous_in_order(o, "user_id", ["created_ts_msk", "order_id"], ["order_id", "created_ts_msk"])
    prev = prev.withColumnRenamed("prev_created_ts_msk", "prev_ts")
    gap = F.floor(F.timestamp_diff("SECOND", F.col("prev_ts"), F.col("created_ts_msk")) / 86400).cast("bigint")
    return prev.select("order_id", "user_id", "prev_order_id", "prev_ts", gap.alias("gap_days"),
                       (gap.cast("double") == F.col("days_since_prev")).alias("matches_given"))
