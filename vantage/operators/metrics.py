"""Engagement and monetisation metrics over event logs.

Distinct counts are taken in two steps (first reduce to one row per user and
day, then count), which keeps a single shuffle per metric and avoids the row
expansion Spark uses for several distinct aggregates in one query.  Global
denominators are scalar subqueries, so no result is crossed with a total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vantage.functions.calendar import month_start
from vantage.operators.joins import join_group_stats
from vantage.session import materialize


def daily_active_users(events: DataFrame, user: str, day: str | Sequence[str], active: Column,
                       name: str = "dau") -> DataFrame:
    """Distinct users per day (or per any keys) among rows where ``active`` holds; days without any are absent."""
    keys = [day] if isinstance(day, str) else list(day)
    return events.where(active).groupBy(*keys).agg(F.count_distinct(user).alias(name))


def approx_daily_active_users(events: DataFrame, user: str, day: str, active: Column,
                              precision: int = 14, name: str = "dau_estimate") -> DataFrame:
    """Daily active users from one HyperLogLog sketch per day.

    A sketch has ``2**precision`` buckets, so its size is bounded, and an error
    of about ``1.04 / 2**(precision / 2)``: 0.8% by default.  Days with few
    users are kept as a list within the sketch and come out exact.
    """
    return events.where(active).groupBy(day).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(user, precision)).alias(name))


def daily_conversion(events: DataFrame, user: str, day: str, converted: Column,
                     names: tuple[str, str, str] = ("visitors", "buyers", "cr")) -> DataFrame:
    """Per day: distinct users, distinct converting users and their ratio (0 without converters)."""
    per_user = events.groupBy(day, user).agg(F.max(F.coalesce(converted, F.lit(False)).cast("int")).alias("_c"))
    visitors, buyers, cr = names
    return (per_user.groupBy(day).agg(F.count("*").alias(visitors), F.sum("_c").cast("bigint").alias(buyers))
            .withColumn(cr, F.col(buyers) / F.col(visitors)))


def order_lines(log: DataFrame, revenue: str = "revenue", extra_not_null: Sequence[str] = ()) -> DataFrame:
    """Rows carrying revenue (dish lines of orders), exact repeats counted once."""
    cond = F.col(revenue).isNotNull()
    for c in extra_not_null:
        cond = cond & F.col(c).isNotNull()
    return log.where(cond).dropDuplicates()


def monthly_order_value(lines: DataFrame, day: str, order: str, revenue: str, rate: str) -> DataFrame:
    """Per month: distinct orders, commission revenue (revenue x rate) and revenue per order."""
    return (lines.groupBy(month_start(F.col(day)).alias("month"))
            .agg(F.count_distinct(order).alias("orders"),
                 F.sum(F.col(revenue) * F.col(rate)).alias("commission_revenue"))
            .withColumn("avg_check", F.try_divide(F.col("commission_revenue"), F.col("orders"))))


def entity_ltv(lines: DataFrame, keys: Sequence[str], order: str, revenue: str, rate: str) -> DataFrame:
    """Per entity: distinct orders and lifetime commission (sum of revenue x rate)."""
    return lines.groupBy(*keys).agg(F.count_distinct(order).alias("orders"),
                                    F.sum(F.col(revenue) * F.col(rate)).alias("ltv"))


def top_k(df: DataFrame, metric: str, tie_keys: Sequence[str], k: int, rank: str = "rank") -> DataFrame:
    """The k rows with the largest ``metric`` (nulls last), ties by ``tie_keys`` ascending, ranked 1..k.

    ``orderBy().limit()`` is planned as a per-partition top-k followed by a
    merge of k rows per task.
    """
    order = [F.col(metric).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tie_keys]]
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank), *df.columns)


def top_items_of_top_entities(lines: DataFrame, entity: str, item: str, order: str, revenue: str, rate: str,
                              n_entities: int, k: int) -> DataFrame:
    """Top ``k`` (entity, item) pairs by commission within the ``n_entities`` best entities."""
    best = top_k(entity_ltv(lines, [entity], order, revenue, rate), "ltv", [entity], n_entities)
    # At most n_entities rows: safe to broadcast.
    chosen = lines.join(F.broadcast(best.select(entity)), entity, "left_semi").where(F.col(item).isNotNull())
    return top_k(entity_ltv(chosen, [entity, item], order, revenue, rate), "ltv", [entity, item], k)


def new_users(log: DataFrame, user: str, first_day: str, day: str, horizon: int) -> DataFrame:
    """Users whose first day lies in [first log day, last log day - horizon]: one row per user."""
    bounds = log.select(F.struct(F.min(day).alias("lo"), F.max(day).alias("hi"))).scalar()
    firsts = log.groupBy(user).agg(F.min(first_day).alias("first_day")).withColumn("_b", bounds)
    return (firsts.where((F.col("first_day") >= F.col("_b.lo"))
                         & (F.col("first_day") <= F.date_sub(F.col("_b.hi"), horizon)))
            .drop("_b"))


def retained_user_days(log: DataFrame, user: str, first_day: str, day: str, horizon: int,
                       newcomers: DataFrame | None = None) -> DataFrame:
    """(user, first_day, day_since) for each day 0..horizon on which a new user was active."""
    newcomers = newcomers if newcomers is not None else new_users(log, user, first_day, day, horizon)
    active = log.select(user, day).distinct()
    joined = active.join(newcomers, user).withColumn("day_since", F.datediff(F.col(day), F.col("first_day")))
    return joined.where(F.col("day_since").between(0, horizon)).select(user, "first_day", "day_since")


def retention_curve(log: DataFrame, user: str, first_day: str, day: str, horizon: int = 7) -> DataFrame:
    """Share of new users active exactly ``day_since`` days after their first day.

    The new users (one row each) are stored once: they give both the
    denominator and the join partner of the active days.
    """
    newcomers = materialize(new_users(log, user, first_day, day, horizon), "newcomers")
    cohort_size = newcomers.select(F.count("*")).scalar()
    retained = retained_user_days(log, user, first_day, day, horizon, newcomers)
    return (retained.groupBy(F.col("day_since").cast("int").alias("day_since"))
            .agg(F.count("*").alias("retained_users"))
            .withColumn("retention_rate", F.col("retained_users") / cohort_size))


def cohort_retention(log: DataFrame, user: str, first_day: str, day: str, horizon: int = 7) -> DataFrame:
    """Retention per monthly cohort relative to the running maximum of retained users."""
    retained = retained_user_days(log, user, first_day, day, horizon)
    counts = (retained.groupBy(month_start(F.col("first_day")).alias("cohort"),
                               F.col("day_since").cast("int").alias("day_since"))
              .agg(F.count("*").alias("retained_users")))
    so_far = Window.partitionBy("cohort").orderBy("day_since").rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumn("retention_rate", F.col("retained_users") / F.max("retained_users").over(so_far))


def rule_counts(df: DataFrame, rules: dict[str, Column], repeated_rows: bool = True) -> DataFrame:
    """One row per rule with the number and share of rows breaking it.

    ``repeated_rows`` adds the count of surplus exact copies (nulls equal).
    """
    names = list(rules)
    wide = df.agg(F.count("*").alias("_all"),
                  *[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_r{i}") for i, cond in enumerate(rules.values())])
    if repeated_rows:
        distinct_rows = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.lit(1).alias("_x")) \
            .select(F.count("*")).scalar()
        wide = wide.withColumn("_rdup", F.col("_all") - distinct_rows)
        names = names + ["repeated_rows"]
    cols = [f"_r{i}" for i in range(len(rules))] + (["_rdup"] if repeated_rows else [])
    parts = ", ".join(f"'{n}', `{c}`" for n, c in zip(names, cols))
    long = wide.selectExpr(f"stack({len(names)}, {parts}) as (rule, rows)", "_all")
    return long.select("rule", F.col("rows").cast("bigint").alias("rows"),
                       F.try_divide(F.col("rows"), F.col("_all")).alias("share"))


def bought_together(lines: DataFrame, group: str, basket: str, item: str) -> DataFrame:
    """Pairs of items that share baskets, and how much more often than by chance.

    Baskets belong to a ``group`` (a restaurant, a shop).  Returns per group and
    pair, smaller item first: ``orders`` with both, ``orders_a`` and ``orders_b``
    with each, and ``lift``, their number against what independent items would
    give.  Pairs are counted within each task before they are shuffled, by pair
    and not by group, so a dominant group is spread over all tasks.
    """
    baskets = materialize(lines.where(F.col(group).isNotNull() & F.col(basket).isNotNull() & F.col(item).isNotNull())
                          .groupBy(group, basket).agg(F.array_sort(F.collect_set(item)).alias("items")), "baskets")
    single = baskets.select(group, F.explode("items").alias("item")).groupBy(group, "item").agg(F.count("*").alias("n"))
    single = materialize(single, "items")
    first = baskets.select(group, "items", F.posexplode("items").alias("at", "item_a"))
    pairs = (first.select(group, "item_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("item_b"))
             .groupBy(group, "item_a", "item_b").agg(F.count("*").alias("orders")))
    totals = baskets.groupBy(group).agg(F.count("*").alias("baskets"))
    for side in ("a", "b"):
        pairs = pairs.join(single.select(group, F.col("item").alias(f"item_{side}"), F.col("n").alias(f"orders_{side}")), [group, f"item_{side}"])
    lift = F.col("orders") * F.col("baskets") / (F.col("orders_a") * F.col("orders_b"))
    return join_group_stats(pairs, totals, [group]).select(group, "item_a", "item_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


def report_rows(df: DataFrame, report: str, keys: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Reshape a report into long rows: report, key (``|``-joined), metric, value."""
    key = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]) if keys else F.lit("")
    base = df.select(key.alias("key"), *[F.col(m).cast("double").alias(m) for m in metrics])
    return (base.unpivot(["key"], list(metrics), "metric", "value")
            .select(F.lit(report).alias("report"), "key", "metric", "value"))
