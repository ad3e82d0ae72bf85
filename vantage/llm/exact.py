"""Exact deduplication through an exchange of Golomb-coded fingerprints.

1. Every input partition hashes its normalised texts and sends each owner (a
   range of the 64-bit hash space) its distinct hashes, sorted and Golomb-coded.
2. Owners merge the lists and answer each with a bitmap of the hashes that
   another partition holds as well.
3. The marked texts are shuffled and grouped by their bytes, which settles what is equal.

A partition sends a hash once however many copies it holds, so a text that
makes up a third of the corpus costs an owner one entry per input partition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.llm.words import bounded_slices
from vantage.session import materialize

#: Documents that one message to the owners covers at most.
MESSAGE_ROWS = 1 << 16
#: Documents per owner, which holds 8 bytes for each at once.
OWNER_ROWS = 1 << 22


def normalise(text: bytes) -> bytes:
    """Replace each run of ``[\\x20\\x09-\\x0D]`` by one space."""
    body = b" ".join(text.split())
    if not body:
        return b" " if text else b""
    edge = b" \t\n\v\f\r"
    return (b" " if text[0] in edge else b"") + body + (b" " if text[-1] in edge else b"")


def golomb_encode(values: np.ndarray, span: int) -> tuple[int, bytes]:
    """Code sorted distinct integers below ``span``: gaps as unary quotient and ``k``-bit remainder.

    Returns ``k`` and the code: remainders packed first, then the quotients'
    unary bits.  ``k`` is chosen so that the mean quotient is below one.
    """
    gaps = np.diff(values, prepend=np.uint64(0))
    k = max(0, (span // max(1, len(values))).bit_length() - 1)
    low = ((gaps[:, None] >> np.arange(k, dtype=np.uint64)) & np.uint64(1)).astype(np.uint8)
    quotients = (gaps >> np.uint64(k)).astype(np.int64)
    unary = np.ones(int(quotients.sum()) + len(values), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 0
    return k, np.packbits(np.concatenate((low.ravel(), unary))).tobytes()


def golomb_decode(code: bytes, k: int, count: int) -> np.ndarray:
    """The integers behind ``golomb_encode``."""
    bits = np.unpackbits(np.frombuffer(code, np.uint8))
    low = bits[: k * count].reshape(count, k).astype(np.uint64) << np.arange(k, dtype=np.uint64)
    zeros = np.flatnonzero(bits[k * count :] == 0)[:count]
    quotients = np.diff(zeros, prepend=-1) - 1
    return np.cumsum(low.sum(axis=1, dtype=np.uint64) + (quotients.astype(np.uint64) << np.uint64(k)), dtype=np.uint64)


def _messages(owners: int, span: int):
    """Per input partition: one row per owner with the documents' keys and digests and the coded hashes."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: list[pa.Array] = []
        digests: list[bytes] = []
        for batch in bounded_slices(batches, "text"):
            keys.append(batch["key"])
            digests += [hashlib.sha256(normalise(t or b"")).digest() for t in batch["text"].cast(pa.large_binary()).to_pylist()]
            if len(digests) >= MESSAGE_ROWS:
                yield from pack(keys, digests)
                keys, digests = [], []
        if digests:
            yield from pack(keys, digests)

    def pack(keys: list[pa.Array], digests: list[bytes]) -> Iterator[pa.RecordBatch]:
        prints = np.frombuffer(b"".join(digests), ">u8")[::4].astype(np.uint64)
        order = np.argsort(prints, kind="stable")
        prints = prints[order]
        keys, digests = pa.chunked_array(keys).take(pa.array(order)), pa.array(digests, pa.binary()).take(pa.array(order))
        cuts = np.searchsorted(prints // np.uint64(span), np.arange(owners + 1, dtype=np.uint64))
        for owner in np.flatnonzero(np.diff(cuts)):
            start, stop = int(cuts[owner]), int(cuts[owner + 1])
            local, counts = np.unique(prints[start:stop] - np.uint64(int(owner) * span), return_counts=True)
            k, code = golomb_encode(local, span)
            yield pa.RecordBatch.from_pydict({
                "owner": [int(owner)], "k": [k], "n": [len(local)], "code": [code],
                "copies": pa.array([counts.astype(np.int32)], pa.list_(pa.int32())),
                "keys": pa.ListArray.from_arrays([0, stop - start], keys.slice(start, stop - start).combine_chunks()),
                "digests": pa.ListArray.from_arrays([0, stop - start], digests.slice(start, stop - start))})

    return send


def _answer(lists: pd.DataFrame) -> pd.DataFrame:
    """An owner's reply: for each list, a bitmap of the hashes that another list holds too."""
    prints = [golomb_decode(c, k, n) for c, k, n in zip(lists["code"], lists["k"], lists["n"], strict=True)]
    merged, counts = np.unique(np.concatenate(prints), return_counts=True)
    shared = merged[counts > 1]
    bitmaps = [np.packbits(np.isin(p, shared)).tobytes() for p in prints]
    return pd.DataFrame({"message": lists["message"], "shared": bitmaps})


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Open the messages again: one row per document, marked if its hash occurs elsewhere."""
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1)
            counts = row["copies"].flatten().to_numpy()
            shared = np.unpackbits(np.frombuffer(row["shared"][0].as_py(), np.uint8))[: len(counts)].astype(bool)
            yield pa.RecordBatch.from_arrays(
                [row["keys"].flatten(), row["digests"].flatten(), pa.array(np.repeat(shared | (counts > 1), counts))],
                ["key", "digest", "suspect"])


def exact_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", owners: int | None = None) -> DataFrame:
    """Group documents whose texts are equal up to white space; the smallest key of a group stays.

    Returns one row per input row: ``key, keep_id, group_size, kept,
    text_sha256``.  Null texts count as empty, so they form one group with the
    empty ones.  Repeated rows are copies of each other; of rows that share
    the smallest key as well, each is marked as kept.  A null key never stays
    while its text has another one.  Other columns are ignored.

    ``owners`` defaults to the session's number of shuffle partitions, or more
    where an owner would get more than 4 million hashes.
    """
    spark = docs.sparkSession
    owners = owners or max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-docs.count() // OWNER_ROWS))
    span = -(-(1 << 64) // owners)
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    sent = rows.mapInArrow(_messages(owners, span), f"owner long, k long, n long, code binary, "
                           f"copies array<int>, keys array<{kind}>, digests array<binary>")
    # Stored, so that the bitmaps return to the very lists they answer even if a task runs again.
    sent = materialize(sent.withColumn("message", F.expr("uuid()")), "fingerprints")
    answers = sent.select("owner", "message", "k", "n", "code").groupBy("owner").applyInPandas(
        _answer, "message string, shared binary")
    prints = materialize(sent.join(answers, "message").select("keys", "digests", "copies", "shared")
                         .mapInArrow(_documents, f"key {kind}, digest binary, suspect boolean"), "fingerprints")

    keys = prints.where("suspect").select(F.col("key").alias("suspect_key")).distinct()
    copies = (rows.join(keys, F.col("key").eqNullSafe(F.col("suspect_key")), "left_semi")
              .groupBy(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ").alias("text"))
              .agg(F.min("key").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .where("group_size > 1")
              .select(F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "group_size"))
    found = prints.join(copies, "digest", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("key")).otherwise(F.col("keep_id"))
    return found.select(F.col("key").alias(key), keep.alias("keep_id"),
                        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                        F.col("key").eqNullSafe(keep).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
