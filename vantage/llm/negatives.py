"""Hard negatives for contrastive training: rows of other labels that score just below an anchor's positives.

Every positive of an anchor asks for the best negatives inside its own window
of scores, and the windows of one anchor overlap.  Their upper limits cut the
scores into disjoint slots, so one pass serves all windows:

1. Anchors and rows are scored block by block.  Of each block, the best
   ``negatives`` rows per anchor and slot go on, whatever window wants them.
2. The blocks' lists are merged per slot, again keeping the best ones.
3. Read from its own slot downwards, the merged slots hold the best rows below
   a positive's upper limit; the window is the head of that list.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vantage.session import materialize

#: Rows, and anchors, that one task compares at a time.
BLOCK_ROWS = 4096
#: Anchors whose scores are held at once.
ANCHORS_AT_ONCE = 256
#: Components count in steps of 1/256.
STEPS = 256.0
#: Largest component; beyond it a score might not fit 64 bits.
LARGEST = 32768.0


def _vectors(table: pa.Table, width: int) -> np.ndarray:
    """Components in whole steps, one row per vector; missing ones at the end count as 0."""
    lists = table["vector"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = np.floor(STEPS * lists.flatten().to_numpy().astype(np.float64))
    return out


def _width(*tables: pa.Table) -> int:
    return max([int(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max(initial=0)) for t in tables])


def _scores(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point where 53 bits hold them, else in 64-bit integers."""
    largest = np.abs(rows).max(initial=0) * np.abs(anchors).max(initial=0) * rows.shape[1]
    if largest < 1 << 53:
        return (anchors @ rows.T).astype(np.int64)
    return anchors.astype(np.int64) @ rows.T.astype(np.int64)


def _best(scores: np.ndarray, eligible: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (anchor, row) of each anchor's ``k`` highest eligible scores; of equal ones, the first rows."""
    lowest = np.iinfo(np.int64).min
    scores = np.where(eligible, scores, lowest)
    if scores.shape[1] > k:
        limit = np.partition(scores, -k, axis=1)[:, -k, None]
        eligible = eligible & (scores >= limit)
    anchor, row = np.nonzero(eligible)
    order = np.lexsort((row, -scores[anchor, row], anchor))
    anchor, row = anchor[order], row[order]
    place = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
    return anchor[place < k], row[place < k]


def _compare(select):
    """Compare a block of rows with a block of anchors; ``select`` yields slots and eligible pairs."""

    def compare(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if len(rows) and len(anchors):
            rows = rows.sort_by("id")
            width = _width(rows, anchors)
            vectors, ids, labels = _vectors(rows, width), rows["id"].to_numpy(), rows["label"].to_numpy()
            for start in range(0, len(anchors), ANCHORS_AT_ONCE):
                part = anchors.slice(start, ANCHORS_AT_ONCE)
                scores = _scores(vectors, _vectors(part, width))
                same = part["label"].to_numpy()[:, None] == labels
                for slot, eligible, k in select(part, scores, same, ids):
                    anchor, row = _best(scores, eligible, k)
                    found.append(pa.table({
                        "anchor_id": part["id"].to_numpy()[anchor], "slot": np.full(len(row), slot, np.int32),
                        "id": ids[row], "score": scores[anchor, row]}))
        return pa.concat_tables(found) if found else FOUND.empty_table()

    return compare


FOUND = pa.schema([("anchor_id", pa.int64()), ("slot", pa.int32()), ("id", pa.int64()), ("score", pa.int64())])


def _positives(k: int):
    def select(anchors, scores, same, ids):
        yield 0, same & (anchors["id"].to_numpy()[:, None] != ids), k
    return select


def _slots(positives: int, k: int):
    """Slots between successive upper limits, highest first; the last one ends at the lowest window's lower limit."""

    def select(anchors, scores, same, ids):
        limits = np.full((len(anchors), positives + 1), np.iinfo(np.int64).min)
        for i, uppers in enumerate(anchors["uppers"].to_pylist()):
            limits[i, : len(uppers)] = uppers
            limits[i, len(uppers) :] = anchors["lowest"][i].as_py() - 1
        for slot in range(positives):
            upper, lower = limits[:, slot, None], limits[:, slot + 1, None]
            yield slot, ~same & (scores <= upper) & (scores > lower), k

    return select


def _over_blocks(rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int, select) -> DataFrame:
    """Compare all rows with all anchors: one task input per pair of blocks."""
    blocks = lambda n: max(1, -(-n // BLOCK_ROWS))
    number = lambda n: F.pmod(F.xxhash64("id"), F.lit(blocks(n)))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks(n) - 1).cast("long")))
    left = rows.select("*", number(n_rows).alias("row_block"), every(n_anchors).alias("anchor_block"))
    right = anchors.select("*", number(n_anchors).alias("anchor_block"), every(n_rows).alias("row_block"))
    cell = ["row_block", "anchor_block"]
    return left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(
        _compare(select), "anchor_id long, slot int, id long, score long")


def _first(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of every anchor's slot over all blocks."""
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def mine_hard_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, lower: int = 30, upper: int = 90,
                        vector: str = "embedding", label: str = "label", key: str = "vec_id") -> DataFrame:
    """For each anchor and positive, the best rows of other labels within a window of scores.

    ``anchor`` marks the rows to find negatives for.  Components count in whole
    steps of 1/256, rounded down, so scores (inner products with the anchor)
    are exact integers.  Higher scores come first, ties by smaller id.  An
    anchor's positives are its first ``positives`` other rows of the same
    label; a positive's negatives are the first ``negatives`` rows of other
    labels that score from ``lower`` to ``upper`` percent of its own score.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; fewer rows where fewer exist, none below a negative
    positive score, as its window is empty.  Ids and labels are integers.

    Rows with a null id, label, vector or component, or one that isn't finite
    or is 32,768 or more in size, take no part.  Of rows that share an id, the
    one with the largest label, then vector, does.  Vectors of different
    lengths compare as if the shorter one ended in zeros.  Other columns are
    ignored.  Anchors and rows are compared in blocks, spread over tasks by id,
    so one frequent label or vector fills no task; no anchor reaches the driver.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < LARGEST))
    known = (rows.where(rows[key].isNotNull() & rows[label].isNotNull() & rows[vector].isNotNull() & usable)
             .groupBy(rows[key].cast("long").alias("id"))
             .agg(F.max(F.struct(rows[label].cast("long").alias("label"), rows[vector].alias("vector"), anchor.alias("anchor"))).alias("row"))
             .select("id", "row.*"))
    known = materialize(known, "vectors")
    total, asked = known.agg(F.count("*"), F.count_if("anchor")).first()
    anchors, known = materialize(known.where("anchor").drop("anchor"), "anchors"), known.drop("anchor")

    near = _first(_over_blocks(known, anchors, total, asked, _positives(positives)), positives).where("score >= 0").select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.expr(f"score * {upper} div 100").alias("upper"), F.expr(f"(score * {lower} + 99) div 100").alias("lower"))
    near = materialize(near, "positives")
    limits = near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.reverse(F.array_sort(F.collect_set("upper"))).alias("uppers"), F.min("lower").alias("lowest"))

    best = _first(_over_blocks(known, anchors.join(limits, "id"), total, asked, _slots(positives, negatives)), negatives)
    merged = best.groupBy("anchor_id").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("down"), F.col("id")))).alias("slots"))
    below = F.slice(F.filter("slots", lambda x: -x["down"] <= F.col("upper")), 1, negatives)
    window = F.filter(below, lambda x: -x["down"] >= F.col("lower"))
    return (near.join(merged, "anchor_id").select("anchor_id", "positive_id", "positive_score", F.posexplode(window).alias("place", "found"))
            .select("anchor_id", "positive_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("found.id").alias("negative_id"),
                    "positive_score", (-F.col("found.down")).alias("negative_score")))
