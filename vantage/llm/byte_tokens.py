"""Byte-level BPE with the ``tiktoken`` library and a local rank file, on texts of any length.

The library finds the words of a text with one regular expression.  On a very
long text that needs much memory, and a long run of white space exhausts the
expression's stack.  So a long text is cut where every match ends anyway:

* before white space that follows another character, as no match holds white
  space after anything else;
* inside a long run of white space before its last character, which belongs to
  the next word.  The run before it is one word and needs no expression.

The parts' tokens, in order, are those of the whole text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from vantage.llm.words import bounded_slices

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: What counts as a word in texts encoded with these ranks.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters that the library's ``\s`` matches.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD_ENDS = regex.compile(f"[^{SPACE}][{SPACE}]")
LONG_GAPS = regex.compile(f"[{SPACE}]{{4096,}}")
#: Characters after which a text is cut at the next chance.
PART_LENGTH = 1 << 18
#: Text encoded at a time; a longer text is encoded alone.
BATCH_BYTES = 8 << 20


def split_at_words(text: str, length: int = PART_LENGTH) -> Iterator[str]:
    """Cut a text without long runs of white space into parts of about ``length`` characters."""
    start = 0
    while len(text) - start > length and (end := WORD_ENDS.search(text, start + length)):
        yield text[start : end.start() + 1]
        start = end.start() + 1
    yield text[start:]


class ByteTokenizer:
    """Encoder and decoder for one rank file: lines of a base64 token and its rank."""

    def __init__(self, ranks: bytes, length: int = PART_LENGTH):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.words = tiktoken.Encoding("words", pat_str=WORDS, mergeable_ranks=table, special_tokens={})
        self.single = tiktoken.Encoding("single", pat_str=r"(?s:.+)", mergeable_ranks=table, special_tokens={})
        self.length = length

    def encode(self, text: str) -> list[np.ndarray]:
        """Ids of consecutive parts of the text."""
        if len(text) < 4096:
            return [self.words.encode_to_numpy(text)]
        parts, start = [], 0
        for gap in LONG_GAPS.finditer(text):
            stop = gap.end() - (gap.end() < len(text))
            parts += map(self.words.encode_to_numpy, split_at_words(text[start : gap.start()], self.length))
            parts.append(self.single.encode_to_numpy(text[gap.start() : stop]))
            start = stop
        return [*parts, *map(self.words.encode_to_numpy, split_at_words(text[start:], self.length))]

    def decode(self, parts: list[np.ndarray]) -> bytes:
        """The bytes that the ids stand for; a token may hold part of a character, so they are joined before reading them as text."""
        return b"".join([self.words.decode_bytes(ids.tolist()) for ids in parts])


@lru_cache(maxsize=2)
def _tokenizer(ranks: bytes) -> ByteTokenizer:
    return ByteTokenizer(ranks)


def read_ranks(path: str | None = None) -> bytes:
    """The rank file's content; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, ranks: bytes, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Encode every text and decode it again: ``key, ids, decoded, n_tokens``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers, the
    layout of token files that trainers map into memory; ``decoded`` holds the
    decoded bytes.  Strings of special tokens are ordinary text.  Null texts
    count as empty and give no tokens; repeated rows and null keys are treated
    like any other; other columns are ignored.  Whole texts are encoded, in
    parts if they are long, so a text may be as long as its row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        for batch in bounded_slices(batches, "text", BATCH_BYTES):
            encoded = [tokenizer.encode(text or "") for text in batch["text"].to_pylist()]
            packed = [b"".join([ids.astype("<u4").tobytes() for ids in parts]) for parts in encoded]
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(packed, pa.binary()), pa.array(map(tokenizer.decode, encoded), pa.binary()),
                 pa.array([len(ids) // 4 for ids in packed], pa.int64())],
                ["key", "ids", "decoded", "n_tokens"])

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return (rows.mapInArrow(encode, f"key {kind}, ids binary, decoded binary, n_tokens long")
            .withColumnRenamed("key", key))
