"""Vectorised hashing of words and word shingles over Arrow string columns.

A word is a run of bytes other than ``[\\x20\\x09-\\x0D]``.  Words are hashed by
a random polynomial over their bytes, shingles by a linear combination of word
hashes; both are finished with a 64-bit mixer, so unequal inputs collide with
probability about 2**-60 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = (0x20, *range(0x09, 0x0E))
PUNCTUATION = tuple(b for b in range(0x21, 0x7F) if not chr(b).isalnum())


def mix(x: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a bijection on 64-bit integers that spreads every input bit."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(n: int, salt: int) -> np.ndarray:
    """``n`` odd 64-bit constants, the same in every process."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(salt << 32)) | np.uint64(1)


class Words(NamedTuple):
    """Words of consecutive texts: text ``i`` owns words ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offset of each text; null counts as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = pc.fill_null(column, b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def bounded_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of ``column`` or a single row.

    Whole rows are kept whole; this only bounds the arrays computed at a time.
    At the end, Arrow gives its spare memory back: Spark uses the process again
    for other tasks.
    """
    for batch in batches:
        ends = text_bytes(batch[column])[1][1:]
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()


def hash_words(column: pa.Array, separators: tuple[int, ...] = SPACES) -> Words:
    """Hash every word of every text with A-Z in lower case; ``separators`` are the bytes between words."""
    data, texts = text_bytes(column)
    codes = seeds(256, 1)
    codes[65:91] = codes[97:123]
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    word = inside[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    starts_of_texts = texts[:-1][texts[:-1] < texts[1:]]
    first[starts_of_texts] = word[starts_of_texts]
    starts = np.flatnonzero(first)
    offsets = np.searchsorted(starts, texts)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), offsets)
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), 0x9E3779B97F4A7C15, np.uint64))
    terms = codes[data[starts[0]:]] * powers[place]
    terms[~word[starts[0]:]] = 0
    return Words(mix(np.add.reduceat(terms, starts - starts[0])), offsets)


def hash_shingles(words: Words, size: int) -> Words:
    """Hash every run of ``size`` words within a text; a shorter text gives one shingle of all its words."""
    hashes, offsets = words
    counts = np.diff(offsets)
    factors = seeds(size, 2)
    n = len(hashes)
    total = np.zeros(n, np.uint64)
    for j in range(min(size, n)):
        total[: n - j] += hashes[j:] * factors[j]
    room = np.repeat(offsets[1:], counts) - np.arange(n)
    keep = room >= size
    short = np.flatnonzero((counts > 0) & (counts < size))
    for text in short:
        start, stop = offsets[text], offsets[text + 1]
        total[start] = (hashes[start:stop] * factors[: stop - start]).sum() + np.uint64(stop - start)
        keep[start] = True
    sizes = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return Words(mix(total[keep]), np.concatenate(([0], np.cumsum(sizes))))
