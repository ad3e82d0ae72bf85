"""From raw documents to training tokens: quality, exact and near duplicates, benchmark leaks, tokenisation.

Each stage takes a session, the documents left so far and the folder of the
stored tables.  Stages only drop whole documents; the columns stay as they are
until the last one, which returns tokens.  An empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.llm import bpe, contamination, exact, near, quality
from vantage.session import materialize


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column has it."""
    while name.lower() in map(str.lower, docs.columns):
        name = f"_{name}"
    return name


def _place() -> Column:
    """What tells documents apart that share an id or have none: the id, missing ones last, and two hashes of the text."""
    return F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"),
                    F.xxhash64("text").alias("hash"), F.xxhash64("text", F.lit(1)).alias("other_hash"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score below 0.5; the model is fitted on the labelled ones.

    Null and empty texts are scored like others.
    """
    model = quality.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"), "quality")
    score = _free_name(docs, "quality")
    return quality.score(docs, model, into=score).where(F.col(score) >= 0.5).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the row with the smallest id of those with equal text, white space aside; null counts as empty.

    Missing ids come last.  Of rows that agree in everything decisive, any one stays.
    """
    row = _free_name(docs, "row")
    rows = materialize(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    order = F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"), F.col(row).alias("row"))
    copies = exact.exact_duplicates(rows.select(order.alias("place"), "text"), key="place")
    return rows.join(copies.where("kept").select(F.col("place.row").alias(row)), row, "left_semi").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates; null and empty texts stay.

    Rows with the same id and text, which the stage before removes, stay or go together.
    """
    copies = near.near_duplicates(docs.select(_place().alias("place"), "text"), key="place")
    return docs.join(copies.where("not kept").select("place").distinct(), _place() == F.col("place"), "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark; null and empty texts stay."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    leaks = contamination.leaked_items(docs.select(_place().alias("place"), "text"), benchmark, key="place")
    return docs.join(leaks.select("place").distinct(), _place() == F.col("place"), "left_anti")


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    return bpe.encode_documents(docs, bpe.read_vocabulary())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_quality),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents; each one's result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
