"""Data-quality checks across the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.functions.text import snake_case_names
from vantage.operators import quality as Q
from vantage.sources.tables import read_table

DUPLICATE_TABLES = ["shop_events", "delivery_log", "app_sessions", "test_participants", "subscribers"]
CANDIDATE_KEYS = [("ticket_orders", "order_id"), ("ticket_events", "event_id"), ("app_sessions", "session_id"),
                  ("subscribers", "user_id"), ("test_participants", "user_id")]
HEADER_TABLES = ["ticket_orders", "ticket_events", "shop_events", "app_sessions"]


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows in the raw event and lookup tables."""
    parts = [Q.duplicate_report(read_table(spark, root, t)).select(F.lit(t).alias("table_name"), "*")
             for t in DUPLICATE_TABLES]
    return reduce(DataFrame.unionByName, parts)


def key_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    """Non-null, distinct and repeated values of candidate key columns."""
    parts = [Q.key_uniqueness(read_table(spark, root, t), c)
             .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "*")
             for t, c in CANDIDATE_KEYS]
    return reduce(DataFrame.unionByName, parts)


def header_normalisation(spark: SparkSession, root: str) -> DataFrame:
    """Normalised headers of the raw tables with the non-null count of each renamed column.

    Headers are trimmed, lower-cased and joined with underscores; a header
    that would clash is renamed first (``overrides``) or the job stops.
    """
    parts = []
    for t in HEADER_TABLES:
        df = read_table(spark, root, t)
        raw = df.columns
        renamed = df.toDF(*snake_case_names(raw))
        profile = Q.column_profile(renamed)
        names = F.create_map(*[x for old, new in zip(raw, renamed.columns) for x in (F.lit(new), F.lit(old))])
        parts.append(profile.select(F.lit(t).alias("table_name"), "position",
                                    names[F.col("column_name")].alias("raw_name"), "column_name", "data_type",
                                    "rows", "non_null"))
    return reduce(DataFrame.unionByName, parts)
