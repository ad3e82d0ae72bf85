"""Removal of byte strings that occur more than once anywhere in a corpus, by suffix sorting.

A window is any run of ``length`` bytes.  Its anchor is the position in it whose
following bytes hash lowest, so equal windows have equal anchors at the same
offset, and only places with a common anchor need to be compared:

1. Windows of a text that share an anchor form a context.  Anchors that occur
   once are unique, and contexts that occur twice as a whole are repeats.
2. One copy of each other context goes to the task of its anchor.  There the
   strings to the right and to the left of the anchors are suffix-sorted;
   neighbours in both orders give the classes of equal windows.
3. An anchor with very many different contexts is split over tasks, which
   then exchange a digest for each of their distinct windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vantage.llm.suffixes import sort_suffixes
from vantage.llm.words import bounded_slices, mix, seeds, text_bytes
from vantage.session import materialize

LENGTH = 400
#: Different contexts of one anchor that a task compares at once.
CONTEXTS_PER_TASK = 1 << 15
#: Bytes of contexts that are sorted together.
BLOCK_BYTES = 8 << 20


def anchor_bytes(length: int) -> int:
    """Bytes hashed at each position: the largest power of two up to a third of the window."""
    return 1 << (max(1, length // 3).bit_length() - 1)


def find_contexts(column: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """Contexts of each text: text, first window, number of windows, offset of the anchor, anchor's hash, context's hash."""
    data, texts = text_bytes(column)
    width = anchor_bytes(length)
    positions = length - width + 1  # that a window's anchor can have
    hashes = seeds(256, 5)[data]
    factors, span = seeds(64, 6), 1
    while span < width and len(hashes) > span:
        hashes = hashes[:-span] * factors[span.bit_length()] + hashes[span:]
        span *= 2
    hashes = mix(hashes)
    ends = np.repeat(texts[1:], np.diff(texts))
    starts = np.flatnonzero(np.arange(len(data)) + length <= ends)
    if not len(starts):
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    # The position in the low half makes the leftmost of equal hashes win.
    lowest = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span * 2 <= positions:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    lowest = np.minimum(lowest[: len(lowest) - positions + span], lowest[positions - span :])
    anchors = (lowest[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    windows = np.diff(first, append=len(starts))
    begin, anchor = starts[first], anchors[first]
    size = windows - 1 + length
    whole = size.astype(np.uint64)
    for i, factor in enumerate(seeds(-(-(length + positions) // width), 7)):  # pieces that cover the context
        whole = mix(whole + hashes[begin + np.minimum(i * width, size - width)] * factor)
    text = np.searchsorted(texts, begin, side="right") - 1
    return text, begin - texts[text], windows, anchor - begin, hashes[anchor].view(np.int64), whole.view(np.int64)


def _context_finder(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text"):
            text, *numbers = find_contexts(batch["text"], length)
            text = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [batch["key"].take(text), batch["print"].take(text), *[pa.array(n, t) for n, t in
                 zip(numbers, (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()), strict=True)]],
                ["key", "print", "first", "windows", "offset", "anchor", "context"])

    return find


def repeated_windows(groups: np.ndarray, bodies: list[bytes], offsets: np.ndarray, windows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare the contexts of each anchor with each other.

    Returns two tables with a row per context and a column per window, in order
    from the last possible offset of the anchor to 0: whether the window occurs
    in another context, and whether it is the first of its class.
    """
    n, positions, width = len(bodies), length - anchor_bytes(length) + 1, anchor_bytes(length)
    ranks, prefixes = [], []
    cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), n]
    for strings, depth in (([b[o:] for b, o in zip(bodies, offsets, strict=True)], width),
                           ([b[:o][::-1] for b, o in zip(bodies, offsets, strict=True)], 0)):
        order, shared = [], []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            own, common = sort_suffixes(strings[a:b], depth)
            order += [a + i for i in own]
            shared += common
        rank = np.zeros(n, np.int64)
        rank[order] = np.arange(n)
        ranks.append(rank)
        prefixes.append(np.array(shared))
    repeated, leading = np.zeros((n, positions), bool), np.zeros((n, positions), bool)
    for offset in range(positions):
        own = np.flatnonzero((offsets - windows < offset) & (offset <= offsets))
        right, left = (np.cumsum(p < t)[r[own]] for p, t, r in zip(prefixes, (length - offset, offset), ranks, strict=True))
        _, first, where, counts = np.unique(right * (n + 1) + left, return_index=True, return_inverse=True, return_counts=True)
        repeated[own, positions - 1 - offset] = counts[where] > 1
        leading[own[first], positions - 1 - offset] = True
    return repeated, leading


def _context_sorter(length: int, key_type: pa.DataType):
    positions = length - anchor_bytes(length) + 1

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Batches come in order of anchor; complete groups are sorted in blocks."""
        waiting: list[pa.RecordBatch] = []
        size = 0
        for batch in bounded_slices(batches, "body", BLOCK_BYTES):
            waiting.append(batch)
            size += batch["body"].nbytes
            if size >= BLOCK_BYTES:
                table = pa.Table.from_batches(waiting).combine_chunks()
                ids = [table[c].to_numpy() for c in ("anchor", "part")]
                same = np.flatnonzero((ids[0] != ids[0][-1]) | (ids[1] != ids[1][-1]))
                if len(same):  # the last group may go on
                    yield from solve(table.slice(0, int(same[-1]) + 1))
                    table = table.slice(int(same[-1]) + 1)
                waiting, size = table.to_batches(), sum(b["body"].nbytes for b in table.to_batches()) if len(same) else 0
        if waiting:
            yield from solve(pa.Table.from_batches(waiting))

    def solve(table: pa.Table) -> Iterator[pa.RecordBatch]:
        anchor, part, parts, first, windows, offset, copies = (
            table[c].to_numpy() for c in ("anchor", "part", "parts", "first", "windows", "offset", "copies"))
        groups = np.cumsum((np.diff(anchor, prepend=anchor[0]) != 0) | (np.diff(part, prepend=part[0]) != 0))
        bodies = table["body"].to_pylist()
        repeated, leading = repeated_windows(groups, bodies, offset, windows, length)
        base = first + offset - (positions - 1)  # window of the first column
        edges = np.diff(np.pad(repeated & (copies == 1)[:, None], ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (rows, begin), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        open_rows, open_windows = np.nonzero(leading & (parts > 1)[:, None])
        starts = open_windows + offset[open_rows] - (positions - 1)
        digests = [hashlib.blake2b(bodies[r][s : s + length], digest_size=16).digest() for r, s in zip(open_rows, starts, strict=True)]
        for rows, begin, end, digest in ((rows, begin, end, [None] * len(rows)), (open_rows, open_windows, open_windows + 1, digests)):
            at = pa.array(rows)
            yield pa.RecordBatch.from_arrays(
                [table["key"].take(at).combine_chunks().cast(key_type), table["print"].take(at).combine_chunks(), pa.array(base[rows] + begin),
                 pa.array(base[rows] + end), pa.array(digest, pa.binary())], ["key", "print", "start", "stop", "window"])

    return sort


def _cutter(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Remove every byte that a repeated window covers."""
        for batch in bounded_slices(batches, "text"):
            counts: list[tuple[int, int, int]] = []
            kept = []
            for text, runs in zip(batch["text"].cast(pa.large_binary()).to_pylist(), batch["runs"].to_pylist(), strict=True):
                text, rest, done, spans = text or b"", [], 0, 0
                for start, stop in sorted((r["start"], r["stop"]) for r in runs or ()):
                    if start > done or not spans:
                        rest.append(text[done:start])
                        spans += 1
                    done = max(done, stop - 1 + length)
                rest.append(text[done:])
                kept.append(b"".join(rest))
                counts.append((len(text), len(text) - len(kept[-1]), spans))
            yield pa.RecordBatch.from_arrays([batch["key"], *map(pa.array, zip(*counts, strict=True)), pa.array(kept, pa.binary())],
                                             ["key", "n_bytes", "n_removed", "n_spans", "kept"])

    return cut


def remove_repeats(docs: DataFrame, length: int = LENGTH, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Cut every ``length``-byte string that starts anywhere else too: ``key, n_bytes, n_removed, n_spans, kept``.

    Texts are taken as UTF-8 bytes, null as empty; strings don't cross texts.
    All occurrences go, the first one too, and what is a repeat is judged
    on the input.  ``kept`` is binary, since a cut may fall within a character.
    Repeated rows are texts of their own and so repeat each other; keys may
    repeat or be null.
    """
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text")).withColumn("print", F.xxhash64("text"))
    kind = rows.schema["key"].dataType.simpleString()
    spot = f"key {kind}, print long, first long, windows int, offset int, anchor long, context long"
    found = materialize(rows.mapInArrow(_context_finder(length), spot), "contexts")
    anchors = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("context").alias("low"), F.max("context").alias("high")).where("n > 1")
    # Stored before the join, whose hot keys Spark can then split.
    anchors = materialize(anchors.select("anchor", (F.col("low") == F.col("high")).alias("alike")), "contexts")
    shared = materialize(found.join(anchors, "anchor"), "contexts")

    # Contexts of anchors that have several: whole copies are settled, one of each is compared with the others.
    mixed = shared.where("not alike")
    spots = F.struct("key", "print", "first", "windows", "offset")
    different = materialize(mixed.groupBy("anchor", "context").agg(F.count(F.lit(1)).alias("copies"), F.any_value(spots).alias("spot")), "contexts")
    parts = materialize(different.groupBy("anchor").agg(F.ceil(F.count(F.lit(1)) / CONTEXTS_PER_TASK).alias("parts")), "contexts")
    compared = different.join(parts, "anchor").select(
        "anchor", F.pmod("context", "parts").alias("part"), "parts", "copies", "spot.*")
    same_text = lambda other: rows["key"].eqNullSafe(other["key"]) & (rows["print"] == other["print"])
    body = F.substring(rows["text"].cast("binary"), (compared["first"] + 1).cast("int"), compared["windows"] + (length - 1))
    bodies = (rows.join(compared, same_text(compared)).select(*[compared[c] for c in compared.columns], body.alias("body"))
              .repartition("anchor", "part").sortWithinPartitions("anchor", "part"))
    key_type = pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string()
    runs = materialize(bodies.mapInArrow(_context_sorter(length, key_type), f"key {kind}, print long, start long, stop long, window binary"), "repeats")

    open_windows = runs.where("window is not null")
    again = open_windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    whole: Column = F.col("first") + F.col("windows")
    copied = different.where("copies > 1").select("anchor", "context")
    ranges = (runs.where("window is null").drop("window")
              .unionByName(open_windows.join(again, "window").select("key", "print", "start", "stop"))
              .unionByName(shared.where("alike").select("key", "print", F.col("first").alias("start"), whole.alias("stop")))
              .unionByName(mixed.join(copied, ["anchor", "context"]).select("key", "print", F.col("first").alias("start"), whole.alias("stop"))))
    by_text = ranges.groupBy("key", "print").agg(F.collect_list(F.struct("start", "stop")).alias("runs"))
    return rows.join(by_text, same_text(by_text), "left").select(rows["key"], "text", "runs").mapInArrow(
        _cutter(length), f"key {kind}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("key", key)
