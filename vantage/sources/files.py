"""Raw file readers: headed CSV and zipped CSV archives.

A zip archive cannot be split, so each archive is one unit of work: the
archives are listed as binary files and parsed inside tasks with
``mapInPandas``, in chunks, so many archives are read in parallel and no
archive passes through the Spark driver.  Values arrive as text and are cast to
the declared types in Spark (unparseable values become null).
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType


def read_csv_table(spark: SparkSession, path: str | list[str], schema: StructType | str | None = None,
                   **options) -> DataFrame:
    """A headed CSV file set; with no schema the types are inferred (a second pass over the data)."""
    reader = spark.read.option("header", "true").options(**options)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def _as_struct(spark: SparkSession, schema: StructType | str) -> StructType:
    if isinstance(schema, StructType):
        return schema
    parsed = spark.createDataFrame([], schema).schema
    return parsed


def _parse_archives(columns: list[str], chunk_rows: int):
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    for name in archive.namelist():
                        if not name.lower().endswith(".csv"):
                            continue
                        with archive.open(name) as handle:
                            for chunk in pd.read_csv(handle, dtype=str, keep_default_na=False, na_values=[""],
                                                     chunksize=chunk_rows):
                                chunk = chunk.reindex(columns=columns)
                                yield chunk.astype(object).where(chunk.notna(), None)
    return parse


def read_zipped_csv(spark: SparkSession, path: str, schema: StructType | str, chunk_rows: int = 100_000,
                    **binary_options) -> DataFrame:
    """Rows of every headed CSV inside the zip archives under ``path``, cast to ``schema``."""
    struct = _as_struct(spark, schema)
    names = [f.name for f in struct.fields]
    text = StructType([StructField(n, StringType()) for n in names])
    files = spark.read.format("binaryFile").options(**binary_options).load(path).select("content")
    raw = files.mapInPandas(_parse_archives(names, chunk_rows), text)
    out = []
    for f in struct.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, TimestampType):
            out.append(F.try_to_timestamp(c).alias(f.name))
        else:
            out.append(c.try_cast(f.dataType).alias(f.name))
    return raw.select(*out)
