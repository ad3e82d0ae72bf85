"""Byte-pair encoding and decoding through a tokenisation automaton.

The automaton reads tokens and accepts exactly the token sequences that the
ordered merge list produces.  Its state is the token read last.  It starts with
one arc per symbol from every state and takes one gadget per merge
``u v -> w``:

* the arc from ``u`` to ``v`` goes, since the pair would have been merged;
* ``w`` is entered wherever ``u`` was: its incoming arcs are copies of ``u``'s;
* ``w`` is left as ``v`` was: its outgoing arcs are copies of ``v``'s.

Copies are stored as references (the two parts and the merge's number), so the
compiled table grows with the merge list and not with the square of the
vocabulary; an arc is looked up by following its copies and then kept.

A word is encoded left to right, trying the longest token first.  Each prefix of
a word has one accepted tokenisation, so a position that leads nowhere is ruled
out for good and the time stays linear in the word.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from vantage.llm.words import bounded_slices

#: The file's mark of a word's last symbol, and the single character that stands for it while encoding.
WORD_END = "</w>"
END = "\ue000"
VOCABULARY_FILE = "word_bpe_49k.json"
#: Text encoded at a time; a longer text is encoded alone.
BATCH_BYTES = 16 << 20


class MergeAutomaton:
    """Deterministic automaton over tokens, compiled from an ordered merge list."""

    def __init__(self, merges: list[tuple[str, str]], vocabulary: dict[str, int]):
        self.ids = vocabulary
        #: token -> (number of the merge that made it, left part, right part)
        self.gadgets: dict[str, tuple[int, str, str]] = {}
        #: removed arcs: (left, right) -> number of the merge that removed them
        self.removed: dict[tuple[str, str], int] = {}
        for number, (left, right) in enumerate(merges):
            self.gadgets.setdefault(left + right, (number, left, right))
            self.removed.setdefault((left, right), number)
        self.longest = max(map(len, vocabulary), default=1)
        self.arcs: dict[tuple[str, str], bool] = {}

    def has_arc(self, before: str, after: str) -> bool:
        """Whether ``after`` may follow ``before``."""
        known = self.arcs.get((before, after))
        if known is None:
            known = self._unwind(before, after)
            if len(self.arcs) < 1 << 19:
                self.arcs[before, after] = known
        return known

    def _unwind(self, before: str, after: str) -> bool:
        """Follow an arc's copies back to the symbols; it exists unless a merge had removed an original by then."""
        clock, inclusive = len(self.removed) + 1, True
        while True:
            number = self.removed.get((before, after))
            if number is not None and (number < clock or inclusive and number == clock):
                return False
            made_before, made_after = self.gadgets.get(before), self.gadgets.get(after)
            if made_before is None and made_after is None:
                return True
            if made_after is None or made_before is not None and made_before[0] > made_after[0]:
                # Outgoing arcs are copied before the merge removes its own arc.
                clock, inclusive, before = made_before[0], False, made_before[2]
            else:
                clock, inclusive, after = made_after[0], True, made_after[1]

    def encode(self, word: str) -> list[str]:
        """Tokens of one pre-split word, given as its symbols and ``END``."""
        size, ids, longest, arcs = len(word), self.ids, self.longest, self.arcs
        path, before, start, stop = [], "", 0, min(size, longest)
        dead = set()  # positions that the accepted path doesn't pass
        while start < size:
            token = word[start:stop]
            if token in ids and stop not in dead and (not start or arcs.get((before, token)) or self.has_arc(before, token)):
                path.append(token)
                before, start, stop = token, stop, min(size, stop + longest)
                continue
            stop -= 1
            if stop == start:
                if not path:
                    raise ValueError(f"no tokens cover {word!r}")
                dead.add(start)
                start -= len(path.pop())
                before = path[-1] if path else ""
        return path


#: Decimal ids joined by a space, arc labels joined by a space, number of tokens.
Encoded = tuple[str, str, int]


def joined(parts: list[Encoded]) -> Encoded:
    """The encoding of consecutive parts, of which some may have no tokens."""
    parts = [p for p in parts if p[2]]
    return " ".join([p[0] for p in parts]), " ".join([p[1] for p in parts]), sum([p[2] for p in parts])


def byte_symbols() -> list[str]:
    """One printable character per byte: printable Latin-1 stands for itself, the rest follow from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordTokenizer:
    """Lower-casing word-level BPE tokenizer read from a ``tokenizers`` JSON file."""

    def __init__(self, spec: dict, cached: int = 1 << 18):
        model = spec["model"]
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        inner = lambda token: token.removesuffix(WORD_END) + END if token.endswith(WORD_END) else token
        self.automaton = MergeAutomaton([(inner(a), inner(b)) for a, b in merges],
                                        {inner(t): i for t, i in model["vocab"].items()})
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.symbols = byte_symbols()
        self.labels = {i: t for t, i in (model["vocab"] | self.special).items()}
        #: token -> its id and its arc's label, as text
        self.written = {t: (str(i), self.labels[i]) for t, i in self.automaton.ids.items()}
        self.limit = cached
        self.known_words: dict[str, Encoded] = {}
        self.known_chunks: dict[bytes, Encoded] = {}

    def forget(self) -> None:
        """Empty the caches of words, runs and arcs, which hold far more than the vocabulary."""
        for cache in (self.known_words, self.known_chunks, self.automaton.arcs):
            cache.clear()

    def _word(self, word: str) -> Encoded:
        known = self.known_words.get(word)
        if known is None:
            plain = word.isascii() and word.isprintable()
            symbols = word if plain else "".join([self.symbols[b] for b in word.encode()])
            arcs = [self.written[t] for t in self.automaton.encode(symbols + END)]
            known = " ".join([a[0] for a in arcs]), " ".join([a[1] for a in arcs]), len(arcs)
            if len(self.known_words) < self.limit:
                self.known_words[word] = known
        return known

    def _parts(self, text: str) -> Iterator[Encoded]:
        for part in self.specials.split(text) if self.specials else [text]:
            if part in self.special:
                yield str(self.special[part]), part, 1
                continue
            # Characters are lowered one by one: a final capital sigma has no form of its own here.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            yield from map(self._word, self.words.findall(part))

    def chunk(self, chunk: bytes) -> Encoded:
        """Encode a run of text without ASCII white space."""
        known = self.known_chunks.get(chunk)
        if known is None:
            text = chunk.decode()
            known = self._word(text.lower()) if text.isascii() and text.isalpha() else joined([*self._parts(text)])
            if len(self.known_chunks) < self.limit:
                self.known_chunks[chunk] = known
        return known

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
        """Ids, labels and number of tokens of each text; special tokens are recognised where their string stands.

        No word, special token or normalisation spans ASCII white space, so
        the texts are cut there and each distinct run is encoded once.
        """
        split = pc.ascii_split_whitespace(texts)
        runs = split.flatten().dictionary_encode()
        known = [self.chunk(c) for c in runs.dictionary.cast(pa.binary()).to_pylist()]
        codes = runs.indices.to_numpy()
        tokens = np.array([k[2] for k in known], np.int64)[codes]
        owner = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
        codes = codes[tokens > 0]
        ends = np.cumsum(np.bincount(owner[tokens > 0], minlength=len(texts)))
        offsets = pa.array(np.concatenate(([0], ends)), pa.int32())

        def written(k: int) -> pa.Array:
            values = pa.array([x[k] for x in known], pa.string()).take(pa.array(codes))
            return pc.binary_join(pa.ListArray.from_arrays(offsets, values), " ")

        return written(0), written(1), np.bincount(owner, tokens, len(texts)).astype(np.int64)

    def decode(self, ids: list[int]) -> str:
        """The arc labels of the ids, joined by a space as the file names no decoder."""
        return " ".join([self.labels[i] for i in ids])


@lru_cache(maxsize=2)
def _tokenizer(spec: str) -> WordTokenizer:
    return WordTokenizer(json.loads(spec))


def read_vocabulary(path: str | None = None) -> str:
    """The tokenizer file's JSON; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, vocabulary: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Encode every text and decode it again: ``key, ids, decoded, n_tokens``.

    ``ids`` holds the decimal ids joined by a space.  Null texts count as
    empty and give no tokens; repeated rows are encoded like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        for batch in bounded_slices(batches, "text", BATCH_BYTES):
            ids, labels, counts = tokenizer.encode(pc.fill_null(batch["text"], ""))
            yield pa.RecordBatch.from_arrays(
                [batch["key"], ids, labels, pa.array(counts)],
                ["key", "ids", "decoded", "n_tokens"])
        tokenizer.forget()

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return (rows.mapInArrow(encode, f"key {kind}, ids string, decoded string, n_tokens long")
            .withColumnRenamed("key", key))


def token_counts(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Encoded length of every text as one ``n_tokens`` row per document; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        for batch in bounded_slices(batches, "text", BATCH_BYTES):
            counts = tokenizer.encode(pc.fill_null(batch["text"], ""))[2]
            yield pa.RecordBatch.from_arrays([pa.array(counts)], ["n_tokens"])
        tokenizer.forget()

    return docs.select(docs[text].alias("text")).mapInArrow(count, "n_tokens long")
