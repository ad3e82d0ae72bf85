"""Table schemas, readers and ingest jobs."""

from vantage.sources.files import read_csv_table, read_zipped_csv
from vantage.sources.ingest import SnapshotTable, ingest_shop_events, merge_by_key, stream_shop_events
from vantage.sources.tables import SCHEMAS, read_table, read_tables

__all__ = ["SCHEMAS", "SnapshotTable", "ingest_shop_events", "merge_by_key", "read_csv_table", "read_table",
           "read_tables", "read_zipped_csv", "stream_shop_events"]
