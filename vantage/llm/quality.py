"""Naive Bayes support vectors: a linear quality classifier over n-gram indicators.

Each text is the set of its hashed byte trigrams, plus one indicator per length of
run of a single repeated word.  Every indicator is scaled by the log-ratio of its
smoothed frequencies in the two classes, counted over all training rows.  A
hinge-loss linear model is then fitted on the scaled, length-normalised vectors
by dual coordinate descent, and a logistic curve turns its margin into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from vantage.llm.words import bounded_slices, hash_words, mix, text_bytes
from vantage.session import materialize

SLOTS = 1 << 18
#: Word runs of these lengths have an indicator each; they take the first slots.
RUNS = (2, 3, 5, 9)
#: Labelled rows that the linear model is fitted on, at most; log-count ratios come from all of them.
SAMPLE_ROWS = 20_000
#: Slope of the logistic curve: a margin of 1, where the hinge loss ends, scores 0.98.
SLOPE = 4.0
#: Text whose features are worked out at a time; they take about fifty times its size.
SLICE_BYTES = 1 << 20


class Model(NamedTuple):
    """Log-count ratio and fitted weight of each slot, and the bias."""

    scales: np.ndarray
    weights: np.ndarray
    bias: float


def indicators(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature slots of each text, and the offset of each text's slots."""
    data, offsets = text_bytes(column)
    code = data.astype(np.uint64)
    code = (code[:-2] << np.uint64(16)) | (code[1:-1] << np.uint64(8)) | code[2:]
    room = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    at = np.flatnonzero(room[: len(code)] >= 3)
    found = [(mix(code[at]) % np.uint64(SLOTS - len(RUNS))).astype(np.int32) + len(RUNS)]
    owners = [np.searchsorted(offsets, at, side="right").astype(np.int32) - 1]
    words = hash_words(column)
    same = np.zeros(len(words.hashes), bool)
    same[1:] = words.hashes[1:] == words.hashes[:-1]
    same[words.offsets[:-1][words.offsets[:-1] < len(same)]] = False
    changes = np.flatnonzero(~same)
    lengths = np.diff(changes, append=len(same))
    of = np.searchsorted(words.offsets, changes, side="right").astype(np.int32) - 1
    for slot, least in enumerate(RUNS):
        found.append(np.full(int((lengths >= least).sum()), slot, np.int32))
        owners.append(of[lengths >= least])
    slots = np.unique((np.concatenate(owners).astype(np.int64) << 18) | np.concatenate(found))
    return (slots & (SLOTS - 1)).astype(np.int32), np.searchsorted(slots >> 18, np.arange(len(column) + 1))


def descend(slots: np.ndarray, offsets: np.ndarray, labels: np.ndarray, scales: np.ndarray,
            cost: float = 1.0, passes: int = 8) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the L2-regularised hinge loss; classes weigh the same in total."""
    signs = np.where(labels == 1, 1.0, -1.0)
    bound = cost * len(labels) / (2 * np.where(labels == 1, max(1, (labels == 1).sum()), max(1, (labels == 0).sum())))
    weights, bias, alpha = np.zeros(len(scales)), 0.0, np.zeros(len(labels))
    rows = [slots[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    values = [scales[r] / max(1e-9, float(np.sqrt((scales[r] ** 2).sum()))) for r in rows]
    order = np.argsort(mix(np.arange(len(rows))))
    for _ in range(passes):
        for i in order:
            gradient = signs[i] * (values[i] @ weights[rows[i]] + bias) - 1
            step = min(max(alpha[i] - gradient / 2, 0.0), bound[i]) - alpha[i]
            if step:
                alpha[i] += step
                weights[rows[i]] += step * signs[i] * values[i]
                bias += step * signs[i]
    return weights, bias


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded_slices(batches, "text", SLICE_BYTES):
        slots, offsets = indicators(batch["text"])
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(slots))
        yield pa.RecordBatch.from_arrays([batch["label"], batch["pick"], lists], ["label", "pick", "slots"])


def fit(docs: DataFrame, labels: DataFrame, label: str, text: str = "text", key: str = "doc_id",
        sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit the model on the documents that ``labels`` marks 0 or 1 in column ``label``.

    Rows without a key or label don't take part.  With no labelled rows, or
    rows of one class only, the margin has that class's sign or is 0.
    """
    marks = labels.select(labels[key].alias("k"), labels[label].cast("int").alias("label")).where("label in (0, 1)")
    # Labels grow with the corpus, so they are merged at every size and never broadcast.
    rows = (docs.select(docs[key].alias("key"), docs[text].alias("text")).join(marks.hint("merge"), F.col("key") == F.col("k"))
            .select("label", F.xxhash64("key").bitwiseAND(0xFFFFF).cast("int").alias("pick"), "text"))
    stored = materialize(rows.mapInArrow(_features, "label int, pick int, slots array<int>"), "features")
    counts = (stored.select("label", F.explode("slots").alias("slot")).groupBy("slot")
              .agg(F.sum("label").alias("ones"), F.count(F.lit(1)).alias("all")).toPandas())
    ones, zeros = np.ones(SLOTS), np.ones(SLOTS)
    ones[counts["slot"]] += counts["ones"]
    zeros[counts["slot"]] += counts["all"] - counts["ones"]
    scales = np.log(ones / ones.sum()) - np.log(zeros / zeros.sum())

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("label", pa.int32()), ("slots", pa.list_(pa.int32()))]))
        rows = table["slots"].combine_chunks()
        offsets = np.concatenate(([0], np.cumsum(rows.value_lengths().to_numpy(zero_copy_only=False)))).astype(np.int64)
        weights, bias = descend(rows.flatten().to_numpy(), offsets, table["label"].to_numpy(), scales)
        yield pa.RecordBatch.from_pydict({"weights": [weights.tobytes()], "bias": [float(bias)]})

    share = min(1.0, sample_rows / max(1, stored.count()))
    sample = stored.where(F.col("pick") < share * (1 << 20)).select("label", "slots")
    solved = sample.coalesce(1).mapInArrow(solve, "weights binary, bias double").first()
    return Model(scales, np.frombuffer(solved["weights"]), solved["bias"]) if solved else Model(scales, np.zeros(SLOTS), 0.0)


def margins(column: pa.Array, model: Model) -> np.ndarray:
    """Signed distance of each text from the border between the classes; a text without n-grams has the bias."""
    slots, offsets = indicators(column)
    owner = np.repeat(np.arange(len(column)), np.diff(offsets))
    scales = model.scales[slots]
    norms = np.sqrt(np.bincount(owner, scales ** 2, len(column)))
    return np.bincount(owner, scales * model.weights[slots], len(column)) / np.maximum(norms, 1e-9) + model.bias


def score(docs: DataFrame, model: Model, text: str = "text", into: str = "score") -> DataFrame:
    """Add column ``into``, from 0 to 1: how likely a text has label 1.  Null texts count as empty.

    All other columns stay; an older column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [c for c in docs.columns if c != into]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, text, SLICE_BYTES):
            scores = 1 / (1 + np.exp(-SLOPE * margins(batch[text], shared.value)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*names, into])

    rows = docs.select(names)
    return rows.mapInArrow(run, StructType([*rows.schema, StructField(into, DoubleType())]))
