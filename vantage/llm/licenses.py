"""License notices in documents: winnowed fingerprints pick candidates, a banded alignment measures them.

Template and document are reduced to the smallest shingle hash of every few
neighbours, so any common run of five words shares a fingerprint.  An inverted
index over the templates' fingerprints gives template and offset of each hit, and
the words around it are aligned with the template within a narrow band, or as a
whole for full license texts.  Licenses whose notices differ in a word or a
number are told apart by these.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vantage.llm.words import PUNCTUATION, SPACES, Words, bounded_slices, hash_shingles, hash_words

_CUSTOMARY = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                         "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "MIT": "Released under the MIT License.",
    "MIT grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                 'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
                 "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
           "following conditions are met",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0 header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                      "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                      "option) any later version.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "ISC": "Released under the ISC License.",
    "BSD-2-Clause": "Released under the BSD 2-Clause License.",
    "BSD-3-Clause": "Released under the BSD 3-Clause License.",
    "Zlib": "Released under the zlib License.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    "CC0-1.0 notice": "This work is licensed under a Creative Commons CC0 1.0 Universal License.",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
    "EPL-1.0 header": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 "
                      "which accompanies this distribution",
    "EPL-2.0 header": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
                      "which is available at",
    "MPL-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1",
}


def _gnu_notices() -> Iterator[tuple[str, str]]:
    for short, name, versions in (("GPL", "", "123"), ("LGPL", "Library ", "2"), ("LGPL", "Lesser ", ("2.1", "3")), ("AGPL", "Affero ", "3")):
        for version in versions:
            spdx = f"{short}-{version if '.' in version else version + '.0'}"
            yield spdx, f"This work is licensed under the GNU {name}General Public License, version {version}."
            yield f"{spdx} header", _CUSTOMARY["GPL-3.0 header"].replace("General", f"{name}General").replace("version 3", f"version {version}")
        yield short, f"This work is licensed under the GNU {name}General Public License."


def _commons_notices() -> Iterator[tuple[str, str]]:
    for more in ("", "-SA", "-ND", "-NC", "-NC-SA", "-NC-ND"):
        name = "Attribution" + more.replace("NC", "NonCommercial").replace("SA", "ShareAlike").replace("ND", "NoDerivatives")
        for version, port in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
            spdx = f"CC-BY{more}-{version}"
            yield f"{spdx} notice", f"This work is licensed under a Creative Commons {name} {version} {port} License."
            yield f"{spdx} title", f"Creative Commons {name} {version} {port}"
            yield f"{spdx} short", f"Licensed under CC BY{more} {version}."


def _all_notices() -> dict[str, str]:
    found = dict(_CUSTOMARY)
    for name, text in (*_gnu_notices(), *_commons_notices()):
        if text not in found.values():
            found.setdefault(name, text)
    texts = sorted((f for f in files(__package__).joinpath("license_texts").iterdir() if f.name.endswith(".txt")), key=lambda f: f.name)
    return found | {f"{f.name[:-4]} text": f.read_text(encoding="utf-8") for f in texts}


#: Customary notices and full texts, by SPDX identifier and form.
NOTICES = _all_notices()
SHINGLE, NEIGHBOURS = 3, 3
#: Words that may be missing or added before a template's word and its match drift apart.
BAND = 4
LEAST_COVERAGE = 0.8
#: Templates of more words are full texts: parts may be left out, moved apart or reworded.
LONG = 80
#: Words at the start of a full text that hold the license's name.
TITLE = 12
#: Words that tell a license from its siblings, and the number of its version.
_KIND = re.compile(r"lesser|library(?=\s+general)|affero|non-?\s?commercial|share-?\s?alike|no-?\s?deriv|\b(?:nc|sa|nd)\b|no\s+attribution|[234]-clause", re.IGNORECASE)
_VERSION = re.compile(r"(?:version|licen[cs]e|\bv|commercial|alike|deriv\w*|attribution|\b(?:by|nc|sa|nd|cc0|a?l?gpl|mpl|epl))[\s,.:(-]*(?:v\.?\s*)?(\d+(?:\.\d+)*)(?!-clause)",
                      re.IGNORECASE)
_KNOWN_BITS = 20
_WORD = re.compile(f"[^{re.escape(''.join(map(chr, SPACES + PUNCTUATION)))}]+")


def winnow(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chosen shingles: hash, text and position in the text.  Every ``NEIGHBOURS`` shingles in a row give at least one."""
    hashes, offsets = hash_shingles(words, SHINGLE)
    chosen = np.zeros(len(hashes), bool)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    n = len(hashes)
    for shift in range(1 - NEIGHBOURS, 1):  # each shingle against the rows of neighbours that hold it
        smallest = np.ones(n, bool)
        for j in range(shift, shift + NEIGHBOURS):
            a, b = max(0, -j), min(n, n - j)
            smallest[a:b] &= (hashes[a:b] <= hashes[a + j : b + j]) | (owner[a:b] != owner[a + j : b + j])
        chosen |= smallest
    at = np.flatnonzero(chosen)
    return hashes[at], owner[at], at - offsets[owner[at]]


def align(template: np.ndarray, words: np.ndarray, shift: int, band: int = BAND) -> tuple[int, int, int]:
    """Longest common subsequence along the diagonal ``word = template word + shift``: matches, first and last word.

    ``last`` is excluded.  Cells further than ``band`` from the diagonal are left out.
    """
    none = (0, 0, 0)
    row: dict[int, tuple[int, int, int]] = {}
    for i, word in enumerate(template.tolist()):
        new: dict[int, tuple[int, int, int]] = {}
        for j in range(max(0, i + shift - band), min(len(words), i + shift + band + 1)):
            cell = max(row.get(j, none), new.get(j - 1, none), key=lambda c: c[0])
            if words[j] == word:
                count, first, _ = row.get(j - 1, none)
                cell = max(cell, (count + 1, first if count else j, j + 1), key=lambda c: c[0])
            new[j] = cell
        row = new
    return max(row.values(), key=lambda c: c[0], default=none)


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two texts share in any order, each as often as both have it."""
    (left, n), (right, m) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(left, right, assume_unique=True, return_indices=True)
    return int(np.minimum(n[i], m[j]).sum())


def align_text(template: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Longest common subsequence of a full text and all given words: matches, first and last word (excluded)."""

    def longest(template: list[int], words: list[int]) -> tuple[int, int]:
        places: dict[int, int] = {}
        for i, word in enumerate(template):
            places[word] = places.get(word, 0) | 1 << i
        full = (1 << len(template)) - 1
        open_, best, end = full, 0, 0
        for j, word in enumerate(words, 1):
            if here := open_ & places.get(word, 0):
                open_ = (open_ + here | open_ - here) & full
                if (count := len(template) - open_.bit_count()) > best:
                    best, end = count, j
        return best, end

    own = words.tolist()
    matched, last = longest(template.tolist(), own)
    return matched, last - longest(template[::-1].tolist(), own[:last][::-1])[1], last


def telling(text: str) -> Counter[str]:
    """The words and version numbers of a notice that tell similar licenses apart."""
    kinds = (re.sub(r"[\s-]", "", m[0].lower()) for m in _KIND.finditer(text))
    return Counter([*kinds, *(re.sub(r"(\.0)+$", "", m[1]) for m in _VERSION.finditer(text))])


def same_license(template: Counter[str], found: Counter[str], long: bool) -> bool:
    """Whether a notice tells of the template's license; a full text names others too, so most of its words must agree."""
    if long:
        return 2 * (template & found).total() >= (template | found).total()
    return template.keys() == found.keys()


def same_title(template: str, found: str) -> bool:
    """Whether two full texts open with the same license's name: both openings tell of the same kind and version.

    Each opening is looked for in a slightly longer one of the other text, since a word more or less shifts its end.
    """
    opening = lambda text, words: telling(" ".join(text.split(maxsplit=words)[:words])).keys()
    return opening(template, TITLE) <= opening(found, TITLE + 4) and opening(found, TITLE) <= opening(template, TITLE + 4)


def names_other_kind(template: Counter[str], found: str) -> bool:
    """Whether a text, with the title above it, tells of a kind of license that the template never mentions."""
    return any(not word[0].isdigit() and word not in template for word in telling(found))


class NoticeIndex:
    """Inverted index from winnowed fingerprints to templates and offsets."""

    def __init__(self, notices: Mapping[str, str]):
        self.names, self.texts = list(notices), list(notices.values())
        words = hash_words(pa.array(list(notices.values()), pa.string()), SPACES + PUNCTUATION)
        self.words = [words.hashes[a:b] for a, b in zip(words.offsets[:-1], words.offsets[1:], strict=True)]
        self.telling = [telling(text) for text in notices.values()]
        self.postings: dict[int, list[tuple[int, int]]] = {}
        for print_, template, place in zip(*map(np.ndarray.tolist, winnow(words)), strict=True):
            self.postings.setdefault(print_, []).append((template, place))
        self.known = np.zeros(1 << _KNOWN_BITS, bool)
        self.known[[p & ((1 << _KNOWN_BITS) - 1) for p in self.postings]] = True

    def search(self, texts: pa.Array, least: float) -> Iterator[tuple[int, str, int, float, int, int]]:
        """Matches as (text, template, matched words, coverage, start, end), without those inside a longer match."""
        words = hash_words(texts, SPACES + PUNCTUATION)
        prints, owners, places = winnow(words)
        near = np.flatnonzero(self.known[(prints & np.uint64((1 << _KNOWN_BITS) - 1)).astype(np.int64)])
        shifts: dict[int, set[tuple[int, int]]] = {}
        for print_, text, place in zip(prints[near].tolist(), owners[near].tolist(), places[near].tolist(), strict=True):
            for template, offset in self.postings.get(print_, ()):
                shifts.setdefault(text, set()).add((template, place - offset))
        for text, candidates in shifts.items():
            own = words.hashes[words.offsets[text] : words.offsets[text + 1]]
            found, before = [], (-1, 0)
            for template, shift in sorted(candidates):
                wanted = self.words[template]
                size = len(wanted)
                slack = size // 10 if size > LONG else BAND
                if template == before[0] and shift - before[1] <= slack // 2:
                    continue  # the words around the last alignment cover it
                before = template, shift
                if size > LONG:
                    begin = max(0, shift - slack)
                    near = own[begin : shift + size + slack]
                    if common_words(wanted, near) < least * size:
                        continue  # no alignment can match more words than both have
                    matched, first, last = align_text(wanted, near)
                    first, last = first + begin, last + begin
                else:
                    matched, first, last = align(wanted, own, shift)
                if matched >= least * size:
                    found.append((matched, matched / size, -first, last, template))
            if not found:
                continue
            taken: list[tuple[int, int]] = []
            refused: set[int] = set()  # full texts that the best alignment showed to be another license
            whole = texts[text].as_py()
            spans = [m.span() for m in _WORD.finditer(whole)]
            for matched, coverage, first, last, template in sorted(found, reverse=True):
                first = -first
                if template in refused or any(a < last and first < b for a, b in taken):
                    continue
                start, end = spans[first][0], spans[last - 1][1]
                rest = re.compile(r"(?:\.\d+)*").match(whole, end).end()  # "version 2" of "version 2.1"
                long = len(self.words[template]) > LONG
                if same_license(self.telling[template], telling(whole[start:rest]), long) and (
                        not long or same_title(self.texts[template], whole[start:rest])
                        and not names_other_kind(self.telling[template], whole[spans[max(0, first - TITLE)][0] : rest])):
                    taken.append((first, last))
                    yield text, self.names[template], matched, coverage, start, end
                elif long:
                    refused.add(template)


def find_notices(docs: DataFrame, notices: Mapping[str, str] = NOTICES, text: str = "text", key: str = "doc_id",
                 least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """License notices of every text: ``key, notice, matched_words, coverage, start, end``, one row per match.

    ``coverage`` is the share of the template's words that stand in the text in
    the same order; ``start`` and ``end`` (excluded) count code points.  Case and
    punctuation don't count.  Where notices overlap the longest match is
    given.  Null and empty texts have none, repeated rows match each.
    ``notices`` are sent to every task and should be templates, not a corpus.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NoticeIndex(notices)
        for batch in bounded_slices(batches, "text"):
            if found := [*index.search(batch["text"], least_coverage)]:
                rows, names, matched, coverage, start, end = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].take(pa.array(rows)), pa.array(names), pa.array(matched, pa.int64()), pa.array(coverage),
                     pa.array(start, pa.int64()), pa.array(end, pa.int64())],
                    ["key", "notice", "matched_words", "coverage", "start", "end"])

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, notice string, matched_words long, coverage double, start long, end long").withColumnRenamed("key", key)
