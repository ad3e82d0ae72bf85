"""Food-delivery app metrics from the event log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.operators import metrics as M
from vantage.operators.quality import null_profile as _null_profile
from vantage.operators.recommend import recommend_by_shared_customers
from vantage.session import materialize
from vantage.sources.tables import read_table



def _order():
    """Rows that are orders."""
    return F.col("event") == "order"


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "delivery_log")


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ordering users per day."""
    return M.daily_active_users(_log(spark, root), "user_id", "log_date", _order())


def daily_active_users_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ordering users per city and day, for comparing markets."""
    return M.daily_active_users(_log(spark, root), "user_id", ["city_id", "log_date"], _order())


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Daily ordering users estimated with HyperLogLog++ (about 1% standard error)."""
    return M.approx_daily_active_users(_log(spark, root), "user_id", "log_date", _order())


def daily_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Daily visitors, ordering visitors and conversion rate."""
    return M.daily_conversion(_log(spark, root), "user_id", "log_date", _order())


def _restaurant_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("rest_id").isNotNull())


def monthly_order_value(spark: SparkSession, root: str, lines: DataFrame | None = None) -> DataFrame:
    """Per month: orders, commission revenue and commission per order."""
    lines = lines if lines is not None else M.order_lines(_log(spark, root))
    return M.monthly_order_value(lines, "log_date", "order_id", "revenue", "commission")


def top_restaurants_by_ltv(spark: SparkSession, root: str, lines: DataFrame | None = None) -> DataFrame:
    """The three restaurants that earned most commission."""
    lines = _restaurant_lines(lines if lines is not None else M.order_lines(_log(spark, root)))
    ltv = M.entity_ltv(lines, ["rest_id"], "order_id", "revenue", "commission")
    return M.top_k(ltv, "ltv", ["rest_id"], 3).select("rank", "rest_id", "orders", "ltv")


def top_dishes_of_top_restaurants(spark: SparkSession, root: str, lines: DataFrame | None = None) -> DataFrame:
    """The five dishes earning most commission within the two best restaurants.

    The order lines are read twice (restaurant ranking, then their dishes),
    so they are stored once unless given.
    """
    lines = lines if lines is not None else materialize(M.order_lines(_log(spark, root)), "order_lines")
    top = M.top_items_of_top_entities(_restaurant_lines(lines), "rest_id", "object_id", "order_id", "revenue",
                                      "commission", 2, 5)
    return top.select("rank", "rest_id", "object_id", "orders", "ltv")


def retention_curve(spark: SparkSession, root: str) -> DataFrame:
    """Share of new users active on each of days 0-7 after their first visit."""
    return M.retention_curve(_log(spark, root), "user_id", "first_date", "log_date", 7)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Day 0-7 retention per monthly cohort relative to the running maximum."""
    return M.cohort_retention(_log(spark, root), "user_id", "first_date", "log_date", 7)


def delivery_log_validation(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking basic consistency rules of the delivery log."""
    rules = {
        "log_before_first_visit": F.col("log_date") < F.col("first_date"),
        "order_without_id": _order() & F.col("order_id").isNull(),
        "order_without_revenue": _order() & F.col("revenue").isNull(),
        "revenue_outside_order": (F.col("event") != "order") & F.col("revenue").isNotNull(),
    }
    return M.rule_counts(_log(spark, root), rules, repeated_rows=True)


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null count and share of every delivery-log column."""
    return _null_profile(_log(spark, root))


def delivery_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The whole delivery report as long rows (report, key, metric, value).

    Combines the consistency gate, daily activity and conversion, monthly
    order value, top restaurants and dishes, retention and cohort retention.
    The deduplicated order lines are stored once for the three order reports.
    """
    lines = materialize(M.order_lines(_log(spark, root)), "order_lines")
    parts = [
        M.report_rows(delivery_log_validation(spark, root), "validation", ["rule"], ["rows", "share"]),
        M.report_rows(daily_active_users(spark, root), "daily_active_users", ["log_date"], ["dau"]),
        M.report_rows(daily_conversion(spark, root), "daily_conversion", ["log_date"], ["visitors", "buyers", "cr"]),
        M.report_rows(monthly_order_value(spark, root, lines), "monthly_order_value", ["month"],
                      ["orders", "commission_revenue", "avg_check"]),
        M.report_rows(top_restaurants_by_ltv(spark, root, lines), "top_restaurants", ["rank", "rest_id"],
                      ["orders", "ltv"]),
        M.report_rows(top_dishes_of_top_restaurants(spark, root, lines), "top_dishes", ["rank", "rest_id", "object_id"],
                      ["orders", "ltv"]),
        M.report_rows(retention_curve(spark, root), "retention_curve", ["day_since"],
                      ["retained_users", "retention_rate"]),
        M.report_rows(cohort_retention(spark, root), "cohort_retention", ["cohort", "day_since"],
                      ["retained_users", "retention_rate"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def dishes_ordered_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of a restaurant's dishes that share orders, with how much more often than by chance."""
    lines = _log(spark, root).where(F.col("event") == "order")
    return M.bought_together(lines, "rest_id", "order_id", "object_id").withColumnsRenamed({"item_a": "dish_a", "item_b": "dish_b"})


def restaurant_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Up to five restaurants per customer in their cities that they haven't tried, by where customers of the same restaurants order."""
    return recommend_by_shared_customers(_log(spark, root).where(_order()), "user_id", "rest_id", "city_id")
