"""Spark session defaults and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (runtime coalescing of
# shuffle partitions, skew-join splitting, broadcast conversion from measured
# sizes) and a fixed session time zone, since all timestamps are zone-less.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "vantage",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage; jobs that cut
    lineage or keep streaming state write below it.  Only a local session
    without the setting gets a private temporary folder.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="vantage-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


# Folders this process created below the checkpoint root, for ``clear_stored``.
_CREATED: list[str] = []


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the checkpoint root."""
    path = f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"
    _CREATED.append(path)
    return path


def clear_stored(spark: SparkSession) -> int:
    """Delete the folders this process created with ``fresh_dir`` (stored intermediates, run tables).

    Call it once the DataFrames read from them are no longer needed.  Only
    folders made here in this run are removed, never a path that came from
    an argument or a setting.  Returns the number of folders deleted.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    deleted = 0
    while _CREATED:
        path = jvm.org.apache.hadoop.fs.Path(_CREATED.pop())
        fs = path.getFileSystem(conf)
        if fs.exists(path) and fs.delete(path, True):
            deleted += 1
    return deleted


def materialize(df: DataFrame, job: str = "stored") -> DataFrame:
    """Write ``df`` once as Parquet below the checkpoint folder and continue from the stored copy.

    Used for intermediates that several later steps read (per-user tables
    feeding rank tests, joined fact tables feeding several reports), so the
    work upstream runs once and lineage stays short if executors are lost.
    """
    path = fresh_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def store_tables(tables: dict[str, DataFrame], out_path: str) -> dict[str, DataFrame]:
    """Write each table to a new folder of its name below ``out_path``; return them as stored."""
    for name, table in tables.items():
        table.write.parquet(f"{out_path}/{name}")
    return {name: table.sparkSession.read.schema(table.schema).parquet(f"{out_path}/{name}") for name, table in tables.items()}
