"""Merkle manifest of a data set: one root digest for all documents, and a proof for each of them.

Each source has a tree over its documents, and the roots of the sources have
one tree above them.  Every 16 consecutive nodes have one parent, the SHA-256
of their digests written as hex text; a source's last group may be smaller.

A tree is stored in aligned blocks of up to 4,096 leaves, and the roots of the
blocks are the leaves of the next blocks.  Inside a block the nodes lie in van
Emde Boas order: the tree is cut at half its height, the upper part comes first,
then each lower part, all of them cut the same way.  Neighbours in the tree are
so neighbours in memory at every scale, and a node's address follows from its
depth and position, without pointers.  Construction and sibling look-up both
work on these addresses.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vantage.operators.joins import join_group_stats
from vantage.operators.quantiles import global_row_number
from vantage.session import fresh_dir, materialize

FANOUT = 16
#: Bytes of a digest as hex text.
DIGEST = 64

PATH = "array<struct<place: int, siblings: string>>"
#: Blocks that end their tree: all of its leaves at that height are in them.
LAST = "size = size(keys)"


def full_size(levels: int) -> int:
    """Nodes of a full tree."""
    return (FANOUT**levels - 1) // (FANOUT - 1)


def address(levels: int, depth: int, place: np.ndarray) -> np.ndarray:
    """Where nodes lie in van Emde Boas order, given their depth (0 for the root) and their places in that level."""
    if levels == 1:
        return np.zeros_like(place)
    upper = levels // 2
    if depth < upper:
        return address(upper, depth, place)
    width = FANOUT ** (depth - upper)
    lower = levels - upper
    return full_size(upper) + place // width * full_size(lower) + address(lower, depth - upper, place % width)


@lru_cache(maxsize=64)
def level_addresses(levels: int, depth: int) -> np.ndarray:
    """Addresses of a whole level, left to right."""
    return address(levels, depth, np.arange(FANOUT**depth))


def levels_over(leaves: int) -> int:
    """Levels of the block that ends a tree with this many leaves."""
    levels = 1
    while FANOUT ** (levels - 1) < leaves:
        levels += 1
    return levels


def build_block(leaves: np.ndarray, levels: int) -> np.ndarray:
    """All nodes of a block in van Emde Boas order, up to the last one in use; digests are hex text."""
    nodes, end = np.zeros(full_size(levels), f"S{DIGEST}"), 1
    for depth in range(levels - 1, -1, -1):
        places = level_addresses(levels, depth)[: len(leaves)]
        nodes[places], end = leaves, max(end, places.max() + 1)
        leaves = np.array([sha256(leaves[i : i + FANOUT].tobytes()).hexdigest().encode() for i in range(0, len(leaves), FANOUT)], nodes.dtype)
    return nodes[:end]


def sibling_texts(nodes: np.ndarray, leaves: int, levels: int) -> tuple[list[bytes], np.ndarray]:
    """The siblings of each node below the root, and for each leaf which of these texts lead up to the root."""
    texts, steps, count, leaf = [], [], leaves, np.arange(leaves)
    for depth in range(levels - 1, 0, -1):
        level = nodes[level_addresses(levels, depth)[:count]]
        steps.append(len(texts) + leaf)
        for start in range(0, count, FANOUT):
            run = level[start : start + FANOUT].tobytes()
            texts += [run[:at] + run[at + DIGEST :] for at in range(0, len(run), DIGEST)]
        count, leaf = -(-count // FANOUT), leaf // FANOUT
    return texts, np.array(steps, np.int64).reshape(-1, leaves).T


def fold(leaf: bytes, places: Sequence[int], siblings: Sequence[bytes]) -> bytes:
    """The root that follows from a leaf and its siblings at every level, nearest first."""
    for place, others in zip(places, siblings, strict=True):
        cut = place * DIGEST
        leaf = sha256(others[:cut] + leaf + others[cut:]).hexdigest().encode()
    return leaf


def _builder(full: int):
    """Make one block of a tree from its leaves; ``full`` is the number of levels of a full block."""

    def build(leaves: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("place")
        size = leaves["size"][0].as_py()
        levels = min(full, levels_over(size))
        nodes = build_block(np.array(leaves["digest"].cast(pa.binary()).to_pylist(), f"S{DIGEST}"), levels)
        whole = lambda name: pa.ListArray.from_arrays([0, len(leaves)], leaves[name].combine_chunks())
        return pa.table({"tree": leaves["tree"][:1], "block": leaves["block"][:1], "start": leaves["place"][:1], "size": [size],
                         "levels": pa.array([levels], pa.int32()), "root": [nodes[0].decode()], "nodes": [nodes.tobytes()],
                         "keys": whole("key"), "claims": whole("claim")})

    return build


def _prove(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every leaf of the blocks with its path to the data set's root; ``path`` leads there from the block's root."""
    for batch in blocks:
        for i in range(len(batch)):
            row = batch.slice(i, 1)
            levels, start = row["levels"][0].as_py(), row["start"][0].as_py()
            keys, claims = row["keys"].flatten(), row["claims"].flatten()
            n = len(keys)
            nodes = np.frombuffer(row["nodes"][0].as_py(), f"S{DIGEST}")
            texts, steps = sibling_texts(nodes, n, levels)
            above = row["path"][0].as_py()
            shared = np.arange(len(texts), len(texts) + len(above))
            texts += [step["siblings"].encode() for step in above]
            steps = np.hstack([steps, np.tile(shared, (n, 1))])
            places = np.arange(n)[:, None] // FANOUT ** np.arange(levels - 1) % FANOUT
            places = np.hstack([places, np.tile(np.array([step["place"] for step in above], np.int64), (n, 1))])
            folded = [claim and fold(claim, *path).decode() for claim, *path in zip(
                claims.cast(pa.binary()).to_pylist(), places.tolist(), [[texts[s] for s in path] for path in steps.tolist()], strict=True)]
            siblings = pa.array(texts, pa.string()).take(pa.array(steps.ravel()))
            path = pa.StructArray.from_arrays([pa.array(places.ravel(), pa.int32()), siblings], ["place", "siblings"])
            leaves = nodes[level_addresses(levels, levels - 1)[:n]]
            same = lambda name: row[name].take(pa.array(np.zeros(n, np.int64)))
            yield pa.RecordBatch.from_arrays(
                [same("tree"), pa.array(start + np.arange(n)), keys, pa.array(leaves.astype(str).tolist(), pa.string()),
                 pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * steps.shape[1], pa.int32()), path), same("roots"),
                 pa.array(folded, pa.string())],
                ["tree", "place", "key", "leaf", "path", "roots", "folded"])


def _number(leaves: DataFrame) -> DataFrame:
    """Place of each leaf in its tree and the tree's number of leaves, without sorting a tree in one task."""
    numbered = global_row_number(leaves, ["tree", "key", "digest"], "number")
    trees = numbered.groupBy("tree").agg(F.min("number").alias("first"), F.count("*").alias("size"))
    return join_group_stats(numbered, trees, ["tree"]).withColumn("place", F.col("number") - F.col("first")).drop("number", "first")


def _grow(leaves: DataFrame, folder: str, levels: int) -> list[DataFrame]:
    """Store the blocks of all trees, lowest first, until every tree has one root."""
    spark, kind, stored = leaves.sparkSession, leaves.schema["key"].dataType.simpleString(), []
    limit = FANOUT ** (levels - 1)
    while not stored or not leaves.isEmpty():
        path = f"{folder}/blocks={len(stored)}"
        (leaves.select("tree", F.expr(f"place div {limit}").alias("block"), "place", "size", "key", "digest", "claim")
         # Dealt by block, so that a tree with most of the leaves is spread over the tasks.
         .repartition("tree", "block").groupBy("tree", "block").applyInArrow(
             _builder(levels), "tree string, block long, start long, size long, levels int, root string, nodes binary, "
                               f"keys array<{kind}>, claims array<string>")
         .write.parquet(path))
        stored.append(spark.read.parquet(path))
        leaves = stored[-1].where(f"size > {limit}").select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("size") / limit).alias("size"),
            F.lit(None).cast(kind).alias("key"), F.col("root").alias("digest"), F.lit(None).cast("string").alias("claim"))
    return stored


def _roots(blocks: list[DataFrame]) -> DataFrame:
    """``tree, root`` of every tree."""
    ends = [b.where(LAST).select("tree", "root") for b in blocks]
    found = ends[0]
    for end in ends[1:]:
        found = found.unionAll(end)
    return found


def _descend(blocks: list[DataFrame], above: DataFrame) -> DataFrame:
    """Paths of all leaves, found from the highest blocks down; ``above`` has ``tree, path, roots`` of every tree."""
    found = None
    for stored in reversed(blocks):
        known = stored.where(LAST).select("tree", "block").join(above, "tree")
        if found is not None:
            known = known.unionAll(found.select("tree", F.col("place").alias("block"), "path", "roots"))
        kind = stored.schema["keys"].dataType.elementType.simpleString()
        found = stored.join(known, ["tree", "block"]).select("tree", "start", "levels", "nodes", "keys", "claims", "path", "roots").mapInArrow(
            _prove, f"tree string, place long, key {kind}, leaf string, path {PATH}, roots array<string>, folded string")
    return found


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 over a row's values: each is ``-`` if null, else its length in bytes, a colon and the value."""
    fields = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-")) for c in columns]
    return F.sha2(F.concat(*fields), 256)


def check_received(docs: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"), key: str = "doc_id",
                   source: str = "source", received: Mapping[str, str] | None = None, folder: str | None = None,
                   block_levels: int = 4) -> DataFrame:
    """Build the manifest of a data set and check received copies of its documents against the root.

    ``columns`` are what a leaf covers.  ``received`` names, for some of them,
    the column with the value that a recipient holds; without it, the documents
    are checked against themselves.  The trees are stored as Parquet below
    ``folder``, a new one in the checkpoint folder by default, in blocks of
    ``block_levels`` levels, leaves and root included.

    Returns one row per document: ``key, leaf, subroot`` (root of its source),
    ``root, path`` (place among its siblings, and their digests, at every level
    from the leaf up), ``folded_root`` (what the received copy and the path give)
    and ``verified`` (whether that is the root).

    Within a source, documents ascend by key, null last; rows with equal keys
    ascend by digest, and repeated rows are leaves of their own.  Sources ascend
    bytewise, null first.  An empty table gives no rows and has no root.  Texts
    of any length are hashed where they lie; only digests are shuffled, and a
    source that holds most documents is spread over many blocks.
    """
    folder = folder or fresh_dir(docs.sparkSession, "manifest")
    held = [docs[(received or {}).get(c, c)] for c in columns]
    # The first character keeps a missing source apart from an empty one, and before all others.
    tree = F.coalesce(F.concat(F.lit("="), docs[source].cast("string")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), docs[key].alias("key"), row_digest([docs[c] for c in columns]).alias("digest"),
                         row_digest(held).alias("claim"))
    # Stored, since numbering reads the leaves twice and hashing the texts is most of the work.
    documents = _grow(_number(materialize(leaves, "leaves")), f"{folder}/documents", block_levels)
    sources = _roots(documents).select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("root").alias("digest"),
                                       F.lit(None).cast("string").alias("claim"))
    top = _grow(_number(sources), f"{folder}/sources", block_levels)
    above = _descend(top, _roots(top).select("tree", F.array().cast(PATH).alias("path"), F.array("root").alias("roots")))
    above = above.select(F.col("key").alias("tree"), "path", F.array("leaf", F.col("roots")[0]).alias("roots"))
    root = F.col("roots")[1]
    return _descend(documents, above).select(
        F.col("key").alias(key), "leaf", F.col("roots")[0].alias("subroot"), root.alias("root"), "path",
        F.col("folded").alias("folded_root"), (F.col("folded") == root).alias("verified"))
