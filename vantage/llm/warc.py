"""Deterministic sharded WARC archives: writer and reader.

Records are sorted by key and cut into shards at keys that depend on the data
alone, so the same records always give the same files.  A task writes its shard
under temporary names and rolls to a new file by compressed size.  When all
shards are written, their files are renamed and a manifest lists them; files of
lost or repeated tasks never enter it.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.session import materialize

#: Payload bytes of a shard, and compressed bytes after which a file ends.
SHARD_BYTES, FILE_BYTES = 64 << 20, 1 << 30
#: Very large collections get larger shards instead of more, each of several files.
MOST_SHARDS = 1 << 14
#: Smaller payloads are stored again rather than referred to.
LEAST_REVISIT = 100
#: Keys looked at to place the shards' borders.
BORDER_KEYS = 1 << 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or URI."""
    return fs.FileSystem.from_uri(uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file://") else uri)


def _record(kind: str, key: str, url: str | None, date: str, digest: str, size: int, payload: bytes, refers_to: str | None) -> bytes:
    """One record as its own gzip member; a revisit keeps the HTTP header alone."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode() + payload
    target = "".join(c if c.isprintable() and c != " " else "".join(f"%{b:02X}" for b in c.encode()) for c in url or f"urn:page:{key}")
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{key}>", f"WARC-Date: {date}", f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha256:{digest}", f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return gzip.compress("\r\n".join([*head, "\r\n"]).encode() + block + b"\r\n\r\n", 6, mtime=0)


def _writer(folder: str, date: str, file_bytes: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each record follows the row that says what it refers to, if any."""
        store, root = open_folder(folder)
        out, name, shard, number, size, records, refers = None, "", None, 0, 0, 0, (None, None, None)

        def close() -> Iterator[pa.RecordBatch]:
            if out:
                out.close()
                yield pa.RecordBatch.from_pydict({"written": [name], "file": [f"part-{shard:06d}-{number:04d}.warc.gz"],
                                                  "records": [records], "bytes": [size]})

        for batch in batches:
            for row in batch.to_pylist():
                here = row["key"], row["digest"]
                if row["html"] is None:
                    refers = (*here, row["refers_to"])
                    continue
                if out is None or row["shard"] != shard or size >= file_bytes:
                    yield from close()
                    number = number + 1 if row["shard"] == shard else 0
                    shard, name, size, records = row["shard"], f"_temporary-{uuid.uuid4().hex}", 0, 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                target = refers[2] if refers[:2] == here else None
                member = _record("response" if target is None else "revisit", "" if row["key"] is None else str(row["key"]), row["url"], date,
                                 row["digest"], len(row["html"]), row["html"] if target is None else b"", None if target is None else str(target))
                out.write(member)
                size, records = size + len(member), records + 1
        yield from close()

    return write


def _renamer(folder: str):
    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        for batch in batches:
            for written, file in zip(batch["written"].to_pylist(), batch["file"].to_pylist(), strict=True):
                if store.get_file_info(f"{root}/{written}").type != fs.FileType.NotFound:  # else an earlier attempt moved it
                    store.move(f"{root}/{written}", f"{root}/{file}")
            yield batch.select(["file", "records", "bytes"])

    return rename


def _interval(borders: np.ndarray):
    """Function that numbers the intervals between sorted keys; a border starts its interval."""

    @F.pandas_udf("int")
    def number(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(borders, values.to_numpy(), side="right").astype(np.int32))

    return number


def _shard_borders(slim: DataFrame, total: int, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys that cut the payloads into about equal sums of bytes, and the keys that they were chosen from."""
    known = slim.where(F.col("key").isNotNull())
    every = max(1, known.count() // BORDER_KEYS)
    picked = known.where(F.pmod(F.xxhash64("key"), F.lit(every)) == 0).select("key").distinct().toPandas()["key"]
    keys = np.sort(picked.to_numpy())
    if shards == 1 or not len(keys):
        return keys[:0], keys
    sizes = known.groupBy(_interval(keys)("key").alias("at")).agg(F.sum("size").alias("size")).toPandas()
    before = np.cumsum(np.bincount(sizes["at"], sizes["size"], len(keys) + 1))[:-1]
    cuts = np.searchsorted(before, total * np.arange(1, shards) / shards)
    return keys[np.unique(cuts[cuts < len(keys)])], keys


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html",
                   date: str = "1970-01-01T00:00:00Z", shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write one record per row into ``folder`` and return the manifest: ``file, records, bytes``.

    Of equal payloads of 100 bytes or more the one with the smallest key is a
    response and the others are revisits of it.  A null payload is empty, a
    null URL is replaced by the record's id, and rows without a key go to the
    shards by digest.  Rows that repeat a key are written each.  No rows give
    an empty manifest.
    """
    spark = pages.sparkSession
    rows = pages.select(pages[key].alias("key"), pages[url].alias("url"), F.coalesce(pages[html].cast("binary"), F.lit(b"")).alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    slim = materialize(rows.select("key", "digest", F.octet_length("html").alias("size")), "page_sizes")
    firsts = (slim.where(F.col("size") >= LEAST_REVISIT).groupBy("digest")
              .agg(F.min("key").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    refers = slim.join(firsts, "digest").where("key > refers_to or key is null and refers_to is not null").select("key", "digest", "refers_to").distinct()

    total = slim.agg(F.sum("size")).first()[0] or 0
    shards = min(max(1, -(-total // shard_bytes)), MOST_SHARDS)
    borders, keys = _shard_borders(slim, total, shards)

    none = F.lit(None)
    stream = rows.select("key", "digest", F.lit(1).alias("turn"), "url", "html", none.cast(rows.schema["key"].dataType).alias("refers_to"))
    stream = stream.unionByName(refers.withColumns({"turn": F.lit(0), "url": none.cast("string"), "html": none.cast("binary")}))
    # The function never sees a null key, which would turn whole numbers into floats.
    any_key = F.coalesce("key", F.lit(keys[0].item() if len(keys) and hasattr(keys[0], "item") else keys[0] if len(keys) else 0))
    shard = F.when(F.col("key").isNull(), F.pmod(F.crc32("digest"), F.lit(shards)).cast("int")).otherwise(_interval(borders)(any_key))
    ordered = (stream.withColumn("shard", shard).repartitionById(shards, "shard")
               .sortWithinPartitions("shard", "key", "digest", "turn", "url"))
    store, root = open_folder(folder)
    store.create_dir(root)
    written = ordered.mapInArrow(_writer(folder, date, file_bytes), "written string, file string, records long, bytes long")
    written.write.parquet(f"{folder}/_written")
    spark.read.parquet(f"{folder}/_written").mapInArrow(_renamer(folder), "file string, records long, bytes long").write.parquet(f"{folder}/_manifest")
    return spark.read.parquet(f"{folder}/_manifest")


def _fields(file: io.BufferedIOBase) -> dict[str, str]:
    lines = iter(lambda: file.readline().rstrip(b"\r\n").decode(), "")
    return {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}


def read_records(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC header, HTTP header and payload of each record; damaged blocks raise ``ValueError``."""
    with gzip.open(file) as records:
        while head := _fields(records):
            block = records.read(int(head["content-length"]))
            if head["warc-block-digest"] != f"sha256:{hashlib.sha256(block).hexdigest()}":
                raise ValueError(f"damaged record {head['warc-record-id']}")
            http = io.BytesIO(block)
            fields = _fields(http)
            yield head, fields, http.read()
            records.read(4)


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """Records of the manifest's files: ``record_id, url, record_type, payload_bytes, payload_digest, refers_to, payload``.

    Size and digest are those of the full payload, also for revisits, whose
    own payload is empty.  The payload of a response is checked against its digest.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        name = lambda urn: urn.removeprefix("<urn:page:").removesuffix(">")
        for batch in batches:
            for file in batch["file"].to_pylist():
                with store.open_input_stream(f"{root}/{file}", compression=None) as stream:
                    for head, http, payload in read_records(stream):
                        digest = head["warc-payload-digest"].removeprefix("sha256:")
                        if head["warc-type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"damaged payload {head['warc-record-id']}")
                        refers = head.get("warc-refers-to")
                        yield pa.RecordBatch.from_pydict({
                            "record_id": [name(head["warc-record-id"])], "url": [head["warc-target-uri"]], "record_type": [head["warc-type"]],
                            "payload_bytes": [int(http["content-length"])], "payload_digest": [digest],
                            "refers_to": pa.array([refers and name(refers)], pa.string()), "payload": [payload]})

    return manifest.select("file").mapInArrow(
        read, "record_id string, url string, record_type string, payload_bytes long, payload_digest string, refers_to string, payload binary")
