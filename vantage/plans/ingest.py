"""Ingest jobs over the stored raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.session import fresh_dir
from vantage.sources.ingest import SnapshotTable, ingest_shop_events, with_period
from vantage.sources.tables import read_table, table_path

SESSION_COLUMNS = ["session_id", "user_id", "session_date", "session_start_ts", "install_date", "session_number",
                   "registration_flag", "page_counter", "region", "device", "test_group", "period"]


def shop_events_ingest(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Ingest the raw shop events and return the written table."""
    out = out_path or f"{fresh_dir(spark, 'shop_events')}/table"
    ingest_shop_events(spark, table_path(root, "shop_events"), out)
    return spark.read.parquet(out).select("user_id", "event_dt", "event_name", "details",
                                          F.col("event_date").cast("date"))


def session_extracts_merge(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Merge the history and test extracts into one session table keyed by session_id."""
    sessions = with_period(read_table(spark, root, "app_sessions"))
    table = SnapshotTable(spark, out_path or f"{fresh_dir(spark, 'sessions')}/table", "session_id")
    table.merge(sessions.where(F.col("period") == "history"))
    table.merge(sessions.where(F.col("period") == "test"))
    return table.current().select(*SESSION_COLUMNS)
