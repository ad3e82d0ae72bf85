"""Batch ingest jobs that write tables and can be rerun safely."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vantage.session import materialize
from vantage.sources.files import read_zipped_csv
from vantage.sources.tables import SCHEMAS

# Shop product events; other names are campaign markers.
SHOP_EVENTS = ["registration", "login", "product_page", "product_cart", "purchase"]


def read_raw(spark: SparkSession, paths: str | list[str], schema: StructType | str, fmt: str = "parquet",
             **options) -> DataFrame:
    """Read raw files with a declared schema (CSV with a header, Parquet or JSON)."""
    reader = spark.read.schema(schema).options(**options)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.format(fmt).load(paths)


def clean_shop_events(raw: DataFrame) -> DataFrame:
    """Product events only, one row per distinct event, with its calendar date."""
    return (raw.select("user_id", "event_dt", "event_name", "details")
            .where(F.col("event_name").isin(SHOP_EVENTS)).dropDuplicates()
            .withColumn("event_date", F.to_date("event_dt")))


def ingest_shop_events(spark: SparkSession, paths: str | list[str], out_path: str,
                       fmt: str = "parquet") -> DataFrame:
    """Add cleaned shop events to a table partitioned by event_date; return counts of this load.

    A load may hold late events of stored days.  The stored rows of its days
    are read, merged with the new ones without repeats and staged; only then
    are those day partitions replaced.  Running the job again over the same
    files, or after a failure, leaves exactly one copy of every event.
    """
    raw = read_raw(spark, paths, SCHEMAS["shop_events"], fmt)
    clean = materialize(clean_shop_events(raw), "shop_load")
    merged = clean
    if _table_exists(spark, out_path):
        stored = spark.read.schema(clean.schema).parquet(out_path)
        merged = clean.unionByName(stored.join(clean.select("event_date").distinct(), "event_date", "left_semi")).distinct()
    staged = materialize(merged, "shop_days")
    # Range slices on (day, time) keep every write task the same size even when
    # one day holds most events, while each task still covers only a few days.
    (staged.repartitionByRange("event_date", "event_dt").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(out_path))
    product = F.col("event_name").isin(SHOP_EVENTS)
    counts = raw.agg(F.count("*").alias("raw_rows"), F.count_if(~product).alias("marker_rows"),
                     F.count_if(product).alias("_product")).withColumn("written_rows", clean.select(F.count("*")).scalar())
    return counts.select("raw_rows", "marker_rows", (F.col("_product") - F.col("written_rows")).alias("repeated_rows"),
                         "written_rows")


def ingest_shop_archives(spark: SparkSession, archives: str, out_path: str) -> DataFrame:
    """Read the shop events inside zipped CSV archives and write them, typed, to a new table.

    Every row is kept as it is, whatever its event, repeated rows too.  Text
    comes back unchanged; only empty details are read as missing, while an
    empty user or event name stays an empty text.
    """
    rows = read_zipped_csv(spark, archives, SCHEMAS["shop_events"])
    rows.fillna("", ["user_id", "event_name"]).write.parquet(out_path)
    return spark.read.parquet(out_path)


def _table_exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def stream_shop_events(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                       lateness: str | None = None, fmt: str = "parquet", available_now: bool = True):
    """Incrementally ingest raw shop event files arriving under ``source``.

    Only files not yet recorded in ``checkpoint`` are read; exact repeats are
    removed by streaming deduplication, and the file sink writes day
    partitions exactly once (its log lists committed files), so a restart
    never adds copies.  Without ``lateness`` the deduplication state keeps
    every distinct event, so a repeat of any age is dropped; with it (for
    example ``"3 days"``) state is bounded and repeats arriving later than
    that after the first copy may pass.  Returns the started query.
    """
    reader = spark.readStream.schema(SCHEMAS["shop_events"]).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    # Only the declared columns: folder names such as ``day=...`` must not make copies distinct.
    events = (reader.load(source).select("user_id", "event_dt", "event_name", "details")
              .where(F.col("event_name").isin(SHOP_EVENTS)))
    if lateness:
        events = events.withWatermark("event_dt", lateness).dropDuplicatesWithinWatermark()
    else:
        events = events.dropDuplicates()
    writer = (events.withColumn("event_date", F.to_date("event_dt")).writeStream.format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint)
              .partitionBy("event_date").outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def merge_by_key(existing: DataFrame | None, extract: DataFrame, key: str) -> DataFrame:
    """Upsert: rows of ``extract`` replace stored rows with the same key; others are kept."""
    incoming = extract.withColumn("_src", F.lit(1))
    rows = incoming if existing is None else existing.withColumn("_src", F.lit(0)).unionByName(incoming)
    values = [c for c in extract.columns if c != key]
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*values), F.col("_src")).alias("_row"))
    return latest.select(key, *[F.col("_row")[c].alias(c) for c in values])


class SnapshotTable:
    """A keyed table stored as numbered snapshots under one folder.

    ``merge`` writes the upserted rows as snapshot ``v=<n+1>`` and then
    appends ``n+1`` to the ``_versions`` table; readers take the newest
    recorded version.  A merge that fails before recording leaves the
    previous version current (its half-written folder is overwritten by the
    next attempt), and a new Spark driver reopening the folder finds the latest
    committed version, so a restart never overwrites committed data.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark, self.path, self.key = spark, path.rstrip("/"), key
        self.version = self._latest_version()

    def _latest_version(self) -> int:
        try:
            row = self.spark.read.parquet(f"{self.path}/_versions").agg(F.max("version")).first()
        except AnalysisException:
            return 0
        return int(row[0] or 0)

    def current(self) -> DataFrame | None:
        if self.version == 0:
            return None
        return self.spark.read.parquet(f"{self.path}/v={self.version}")

    def merge(self, extract: DataFrame) -> DataFrame:
        merged = merge_by_key(self.current(), extract, self.key)
        nxt = self.version + 1
        merged.write.mode("overwrite").parquet(f"{self.path}/v={nxt}")
        self.spark.range(1).select(F.lit(nxt).alias("version")).write.mode("append") \
            .parquet(f"{self.path}/_versions")
        self.version = nxt
        return self.current()


def with_period(sessions: DataFrame) -> DataFrame:
    """Tag sessions as history (no test group) or test."""
    return sessions.withColumn("period", F.when(F.col("test_group").isNull(), "history").otherwise("test"))
