"""Benchmark passages in documents, found by SimHash over windows of each item's size.

Every run of a document that is as long as some benchmark item gets a 64-bit
SimHash of its word shingles; a document shorter than the item is one such run.  A multi-index over eight blocks of the items'
fingerprints returns every item within the Hamming radius: two fingerprints that
differ in at most ``RADIUS`` bits differ in at most ``RADIUS // 8`` of one block.
The shingles of each candidate are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.llm.words import PUNCTUATION, SPACES, bounded_slices, hash_shingles, hash_words
from vantage.session import materialize

WORDS_PER_SHINGLE, LEAST_SIMILARITY = 5, 0.8
#: At a similarity of 0.8 fingerprints differ in 10 bits on average, with a standard deviation of 3.
RADIUS, BLOCKS = 20, 8
#: Benchmark items sent to the executors at a time; larger benchmarks take several passes over the documents.
ITEMS_PER_PASS = 20_000

_FLIPS = np.array([x for x in range(256) if x.bit_count() <= RADIUS // BLOCKS], np.uint8)
_KNOWN_BITS = 22


class Items(NamedTuple):
    """Benchmark items of one size: fingerprints, block entries (key, item) in order of key, and shingles."""

    prints: np.ndarray
    keys: np.ndarray
    entries: np.ndarray
    shingles: list[np.ndarray]
    numbers: np.ndarray


def running_votes(shingles: np.ndarray) -> np.ndarray:
    """Votes of all shingles so far for each of the 64 bits; row ``i`` covers the first ``i`` shingles."""
    bits = np.unpackbits(shingles.view(np.uint8)).reshape(-1, 64).astype(np.int32) * 2 - 1
    return np.concatenate((np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)))


def simhash(votes: np.ndarray) -> np.ndarray:
    """Fingerprints as rows of eight bytes from rows of 64 vote totals; a repeated shingle votes as often as it stands."""
    return np.packbits(votes > 0, axis=1)


def index_items(texts: pa.Array) -> dict[int, Items]:
    """Items by their number of shingles."""
    shingles, offsets = hash_shingles(hash_words(texts, SPACES + PUNCTUATION), WORDS_PER_SHINGLE)
    sizes = np.diff(offsets)
    votes = running_votes(shingles)
    found = {}
    for size in np.unique(sizes[sizes > 0]):
        numbers = np.flatnonzero(sizes == size)
        prints = simhash(votes[offsets[numbers + 1]] - votes[offsets[numbers]])
        near = prints[:, :, None] ^ _FLIPS
        keys = (near.astype(np.int32) + (np.arange(BLOCKS, dtype=np.int32) << 8)[:, None]).ravel()
        order = np.argsort(keys, kind="stable")
        items = np.repeat(np.arange(len(numbers)), BLOCKS * len(_FLIPS))[order]
        found[int(size)] = Items(prints, keys[order], items, [np.sort(shingles[offsets[n] : offsets[n + 1]]) for n in numbers], numbers)
    return found


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two lists of shingles; a shingle weighs as often as it stands."""
    values, where = np.unique(np.concatenate((a, b)), return_inverse=True)
    left, right = np.bincount(where[: len(a)], minlength=len(values)), np.bincount(where[len(a) :], minlength=len(values))
    return float(np.minimum(left, right).sum() / np.maximum(left, right).sum())


class Known(NamedTuple):
    """All shingles of the items: a table of their low bits for a first look, and their values in order."""

    table: np.ndarray
    values: np.ndarray

    def find(self, shingles: np.ndarray) -> np.ndarray:
        """Positions of the shingles that some item has."""
        near = np.flatnonzero(self.table[(shingles & np.uint64(len(self.table) - 1)).astype(np.int64)])
        return near[np.isin(shingles[near], self.values)]


def known_shingles(index: dict[int, Items]) -> Known:
    values = np.unique(np.concatenate([s for group in index.values() for s in group.shingles]))
    table = np.zeros(1 << _KNOWN_BITS, bool)
    table[(values & np.uint64(len(table) - 1)).astype(np.int64)] = True
    return Known(table, values)


def find_items(texts: pa.Array, index: dict[int, Items], known: Known) -> Iterator[tuple[int, int, float, int, int]]:
    """Matches as (text, item, similarity, first word, words): the best window for each text and item.

    A window without any shingle of an item has similarity 0, so fingerprints
    are only made near such shingles.
    """
    shingles, offsets = hash_shingles(hash_words(texts, SPACES + PUNCTUATION), WORDS_PER_SHINGLE)
    hits = known.find(shingles)
    if not len(hits):
        return
    owner = np.searchsorted(offsets, hits, side="right") - 1
    begin, end = offsets[owner], offsets[owner + 1]
    largest = max(index)
    hit = np.unique(owner)
    sizes = offsets[hit + 1] - offsets[hit]

    def around(before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """All positions from ``before`` up to ``after``, each once."""
        steps = np.zeros(len(shingles) + 1, np.int32)
        np.add.at(steps, before, 1)
        np.add.at(steps, np.maximum(after, before), -1)
        return np.flatnonzero(np.cumsum(steps[:-1]) > 0)

    near = around(np.maximum(begin, hits - largest + 1), np.minimum(end, hits + largest))
    votes = running_votes(shingles[near])
    best: dict[tuple[int, int], tuple[float, int, int]] = {}
    for size, items in index.items():
        starts = around(np.maximum(begin, hits - size + 1), np.minimum(end - size, hits) + 1)
        short = (sizes < size) & (sizes / size >= LEAST_SIMILARITY)  # shorter texts can't be similar enough
        lengths = np.concatenate((np.full(len(starts), size), sizes[short]))
        starts = np.concatenate((starts, offsets[hit[short]]))
        if not len(starts):
            continue
        at = np.searchsorted(near, starts)
        prints = simhash(votes[at + lengths] - votes[at])
        keys = prints.astype(np.int32) + (np.arange(BLOCKS, dtype=np.int32) << 8)
        low, high = np.searchsorted(items.keys, keys.ravel()), np.searchsorted(items.keys, keys.ravel(), side="right")
        counts = high - low
        entry = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        pairs = np.unique(np.repeat(np.arange(len(starts)), BLOCKS).repeat(counts) * len(items.numbers) + items.entries[entry])
        window, item = pairs // len(items.numbers), pairs % len(items.numbers)
        close = np.bitwise_count(prints[window] ^ items.prints[item]).sum(axis=1) <= RADIUS
        for w, i in zip(window[close], item[close], strict=True):
            start, length = int(starts[w]), int(lengths[w])
            alike = similarity(shingles[start : start + length], items.shingles[i])
            text = int(np.searchsorted(offsets, start, side="right")) - 1
            pair = text, int(items.numbers[i])
            if alike >= LEAST_SIMILARITY and alike > best.get(pair, (0,))[0]:
                best[pair] = alike, start - int(offsets[text]), length + WORDS_PER_SHINGLE - 1
    yield from ((*pair, *match) for pair, match in sorted(best.items()))


def _search(docs: DataFrame, items: pd.DataFrame, kinds: tuple[str, str]) -> DataFrame:
    """The matches of these items, stored, so that the next ones can take their place in memory."""
    texts, ids = pa.array(items["text"], pa.string()), pa.array(items["id"])
    shared = docs.sparkSession.sparkContext.broadcast((texts, ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, ids = shared.value
        index = index_items(texts)
        known = known_shingles(index) if index else None
        for batch in bounded_slices(batches, "text") if index else ():
            if found := [*find_items(batch["text"], index, known)]:
                text, item, alike, first, words = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].take(pa.array(text)), ids.take(pa.array(item)), pa.array(alike), pa.array(first, pa.int64()), pa.array(words, pa.int64())],
                    ["key", "item", "similarity", "first_word", "n_words"])

    matches = materialize(docs.mapInArrow(run, f"key {kinds[0]}, item {kinds[1]}, similarity double, first_word long, n_words long"), "leaks")
    shared.destroy()
    return matches


def leaked_items(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id",
                 item: str = "item_id", items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """Documents that hold a benchmark item: ``key, item, similarity, first_word, n_words``.

    Case, punctuation and white space don't count.  A match is a run as long as
    the item, or the whole of a shorter document, with a weighted similarity of 0.8 or more over shingles of five
    words; the best run is given for each document and item.  An item of fewer
    than five words matches only texts that consist of it.  Null and empty
    texts match nothing, repeated documents and items match each.
    """
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    items = benchmark.select(benchmark[item].alias("id"), benchmark[text].alias("text")).where("text is not null")
    kinds = tuple(t.schema[c].dataType.simpleString() for t, c in ((rows, "key"), (items, "id")))
    passes = max(1, -(-items.count() // items_per_pass))
    part = F.pmod(F.xxhash64("id", "text"), F.lit(passes))
    found = [_search(rows, items.where(part == i).toPandas(), kinds) for i in range(passes)]
    matches = found[0]
    for more in found[1:]:
        matches = matches.unionAll(more)
    return matches.withColumnsRenamed({"key": key, "item": item})
