"""Secret scanning through nested encodings.

A text is scanned as it stands, then every layer that can be unwrapped from it
(percent-escapes, Unicode escapes, base64 and compressed data within base64) is
scanned too, and unwrapped again until nothing new turns up.  Spans found in a
layer are mapped back to the characters of the text that encode them.
"""

from __future__ import annotations

import base64
import bz2
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from vantage.llm.words import bounded_slices

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
#: Base64 of the shortest secret has 22 digits.
SHORTEST = 22
_DIGIT = "[A-Za-z0-9+/_-]"
#: A line break within base64, also as written in JSON strings, with indentation or quote marks.
_BREAK = r"[ \t]*+(?:\r?\n|(?:\\r)?\\n)[ \t>]*+"
#: A long run of digits or runs joined by line breaks.
BASE64 = re.compile(f"(?<!{_DIGIT})(?:{_DIGIT}{{{SHORTEST},}}+(?:{_BREAK}{_DIGIT}++)*+|{_DIGIT}++(?:{_BREAK}{_DIGIT}++)++)")
_RUN = re.compile(f"{_BREAK}|({_DIGIT}++)")
_COMPRESSED = re.compile(rb"\x1f\x8b\x08|BZh[1-9]|\xfd7zXZ\x00|\x78[\x01\x5e\x9c\xda]")

#: Byte table that turns characters of a long run into one letter, so that a plain search finds the runs.
_HEX_RUN = bytes(104 if chr(b) in "0123456789abcdef" else 32 for b in range(256))

Span = tuple[int, int, str]


class Layer(NamedTuple):
    """A text, and how its character spans map to spans of the original."""

    text: str
    locate: Callable[[int, int], tuple[int, int]]


def scan(text: str) -> Iterator[Span]:
    """Secrets that stand in a text, as (start, end, kind)."""
    low = text.lower()
    if any(word in low for word in KEYWORDS):
        yield from ((m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12)
    if "AKIA" in text:
        yield from ((m.start(), m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 18)
    if b"h" * 16 in text.encode().translate(_HEX_RUN):
        yield from ((m.start(), m.end(), "hex") for m in HEX.finditer(text))


def _percent(run: str) -> tuple[str, int]:
    return bytes.fromhex(run.replace("%", "")).decode(), 3


def _unicode(run: str) -> tuple[str, int]:
    return bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be"), 6


def unescape(layer: Layer, pattern: re.Pattern, decode: Callable[[str], tuple[str, int]]) -> Iterator[Layer]:
    """The layer with its escapes replaced, if there are any; escapes that aren't valid text stay."""
    pieces, begins, origins, done, size = [], [], [], 0, 0

    def add(piece: str, start: int, end: int) -> None:
        nonlocal size
        pieces.append(piece)
        begins.append(size)
        origins.append((start, end))
        size += len(piece)

    for match in pattern.finditer(layer.text):
        try:
            decoded, width = decode(match[0])
        except UnicodeDecodeError:
            continue
        add(layer.text[done : match.start()], done, match.start())
        at = match.start()
        for char in decoded:
            units = len(char.encode()) if width == 3 else len(char.encode("utf-16-be")) // 2
            add(char, at, at + width * units)
            at += width * units
        done = match.end()
    if not pieces:
        return
    add(layer.text[done:], done, len(layer.text))

    def locate(start: int, end: int) -> tuple[int, int]:
        first, last = (bisect_right(begins, p) - 1 for p in (start, end - 1))
        (a, b), (c, d) = origins[first], origins[last]
        plain = [y - x == len(pieces[i]) for i, (x, y) in ((first, (a, b)), (last, (c, d)))]
        return layer.locate(a + (start - begins[first]) * plain[0], c + end - begins[last] if plain[1] else d)

    yield Layer("".join(pieces), locate)


def unpack(data: bytes, at: int = 0) -> tuple[bytes, int]:
    """Decompress the gzip, zlib, bzip2 or xz streams that start at ``at``; also gives where they end.

    Other or damaged data gives nothing and ends where it starts.
    """
    plain = []
    while kind := _COMPRESSED.match(data, at):
        stream = {b"B": bz2.BZ2Decompressor, b"\xfd": lzma.LZMADecompressor}.get(kind[0][:1], lambda: zlib.decompressobj(47))()
        try:
            piece = stream.decompress(memoryview(data)[at:])
        except (zlib.error, OSError, lzma.LZMAError, ValueError, EOFError):
            break
        if not stream.eof:
            break
        plain.append(piece)
        at = len(data) - len(stream.unused_data)
    return b"".join(plain), at


def _decode(digits: str) -> bytes:
    digits = digits[: len(digits) - (len(digits) % 4 == 1)].translate({45: 43, 95: 47})
    return base64.b64decode(digits + "=" * (-len(digits) % 4))


def _readable(data: bytes) -> str | None:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return None


def wrapped_blocks(text: str, start: int, end: int) -> Iterator[list[tuple[int, int]]]:
    """Spans of the lines that were one base64 text before it was wrapped.

    Wrapped lines are equally long up to the last, which may be shorter; the
    first may follow other text on its line.  A line that repeats the one before
    or opens with a named secret of its own is a text of its own.
    """
    lines: list[tuple[int, int]] = []
    width = 0
    for run in _RUN.finditer(text, start, end):
        if not run[1]:
            continue
        size = len(run[1])
        if lines:
            a, b = lines[-1]
            head = _decode(run[1]).decode("latin-1")
            opens = (m := ASSIGN.match(head)) and len(m[2]) >= 12 or (m := ACCESS.match(head)) and len(m[0]) >= 18
            if width and (b - a < width or size > width) or text[a:b] == run[1] or opens:
                yield lines
                lines, width = [], size
        elif start == 0 or text[start - 1] in "\r\n":
            width = size
        lines.append(run.span())
        width = width or (size if len(lines) > 1 else 0)
    yield lines


def unwrap_base64(layer: Layer) -> Iterator[Layer]:
    """What stands behind base64, decompressed as often as it was compressed.

    A block of lines that is text as a whole is one piece, and so is a compressed
    stream.  Otherwise data may start at any digit, after a path for example, and
    hold other bytes too; then a span covers the digits that encode it.
    """
    for match in BASE64.finditer(layer.text):
        for lines in wrapped_blocks(layer.text, *match.span()):
            if len(lines) > 1 and _readable(_decode("".join(layer.text[a:b] for a, b in lines))) is None:
                *whole, last = lines  # a word on the next line is no part of the text before it
                if _readable(_decode("".join(layer.text[a:b] for a, b in whole))) is not None:
                    yield from _unwrap_lines(layer, whole)
                    lines = [last]
            yield from _unwrap_lines(layer, lines)


def _unwrap_lines(layer: Layer, lines: list[tuple[int, int]]) -> Iterator[Layer]:
    digits = "".join(layer.text[a:b] for a, b in lines)
    if len(digits) < SHORTEST:
        return
    begins = [0, *accumulate(b - a for a, b in lines)]

    def place(digit: int) -> int:
        line = bisect_right(begins, digit, hi=len(lines)) - 1
        return lines[line][0] + digit - begins[line]

    def locate(first: int, start: int, end: int) -> tuple[int, int]:
        """Where the bytes from ``start`` to ``end`` stand, if decoding began at digit ``first``."""
        last = min(first - (-end * 4 // 3), len(digits))
        return layer.locate(place(first + start * 4 // 3), place(last - 1) + 1)

    for first in range(4):
        data = _decode(digits[first:])
        if first == 0 and (text := _readable(data)) is not None:
            yield Layer(text, lambda _a, _b: layer.locate(lines[0][0], lines[-1][1]))
        else:
            yield Layer(data.decode("latin-1"), lambda a, b, first=first: locate(first, a, b))
        at = 0
        while stream := _COMPRESSED.search(data, at):
            start = stream.start()
            plain, at = unpack(data, start)
            if at == start:
                at += 1
                continue
            while (inner := unpack(plain))[1]:
                plain = inner[0]
            text = _readable(plain)
            yield Layer(plain.decode("latin-1") if text is None else text,
                        lambda _a, _b, first=first, start=start, end=at: locate(first, start, end))


def unwrap(text: str) -> Iterator[Layer]:
    """All layers directly within a text, with spans mapped to that text."""
    layer = Layer(text, lambda start, end: (start, end))
    yield from unwrap_base64(layer)
    if "%" in text:
        yield from unescape(layer, PERCENT, _percent)
    if "\\u" in text:
        yield from unescape(layer, UNICODE, _unicode)


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """Spans found in the text itself, and all spans with those of its inner layers; both in order.

    Each distinct layer is scanned and unwrapped once, and its spans are reported for every place where it stands.
    """
    order = lambda span: (span[0], KINDS.index(span[2]), span[1])
    base = sorted(scan(text), key=order)
    found: dict[str, set[Span]] = {text: set(base)}
    around: dict[str, list[tuple[str, Callable[[int, int], tuple[int, int]]]]] = {text: []}
    waiting = [text]
    while waiting:
        outer = waiting.pop()
        for new in unwrap(outer):
            if new.text not in found:
                found[new.text], around[new.text] = set(scan(new.text)), []
                waiting.append(new.text)
            around[new.text].append((outer, new.locate))
    moving = [(inner, span) for inner, spans in found.items() for span in spans]
    while moving:  # ends for layers that unwrap to an earlier one too, as each span counts once in a text
        inner, (start, end, kind) = moving.pop()
        for outer, locate in around[inner]:
            span = (*locate(start, end), kind)
            if span not in found[outer]:
                found[outer].add(span)
                moving.append((outer, span))
    return base, sorted(found[text], key=order)


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))


def scan_documents(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Secrets of every text: ``key, plain, found``, both lists of ``(start, end, kind)``.

    ``plain`` has the spans that stand in the text itself, ``found`` these and
    the ones behind encodings.  Positions count code points, ``end`` excluded.
    Null texts count as empty and have none; repeated rows are scanned each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text"):
            plain, found = zip(*[find_secrets(t or "") for t in batch["text"].to_pylist()], strict=True)
            rows = [[dict(zip(("start", "end", "kind"), s, strict=True)) for s in spans] for spans in (*plain, *found)]
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(rows[: len(plain)], _SPANS), pa.array(rows[len(plain) :], _SPANS)],
                ["key", "plain", "found"])

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind, spans = rows.schema["key"].dataType.simpleString(), "array<struct<start int, end int, kind string>>"
    return rows.mapInArrow(run, f"key {kind}, plain {spans}, found {spans}").withColumnRenamed("key", key)
