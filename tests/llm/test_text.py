"""Tokens, lengths, secrets, license notices and quality: operators that look at one text at a time."""

import base64
import bz2
import gzip
import lzma
import os
import random
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import Row

from vantage.llm import bpe, lengths, licenses, quality, secrets
from vantage.llm.words import hash_shingles, hash_words

TEXTS = ["", " ", "a", "The  cat\tsat.", "İΣΑΣ ς Σ", "x<|endoftext|>y <|ENDOFTEXT|>", "it's don't'll", "日本語 テスト é ́a", "🎉🎉 ½ ²3",
         "=-=-" * 60, "a" * 3000, "hahahahaha anananana", None]


def _docs(spark, texts):
    return spark.createDataFrame([Row(doc_id=i, text=t, key="clash", ids=i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, key string, ids long")


def test_tokens_equal_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))
    rows = bpe.encode_documents(_docs(spark, TEXTS), bpe.read_vocabulary()).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == " ".join(map(str, ids)) and row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_automaton_follows_the_merge_list():
    merges = [("a", "b"), ("a", "a"), ("ab", "a"), ("aa", "aa"), ("b", "b"), ("ab", "ab")]
    automaton = bpe.MergeAutomaton(merges, {t: i for i, t in enumerate(["a", "b", *[x + y for x, y in merges]])})
    dice = random.Random(1)
    for _ in range(300):
        tokens = word = dice.choices("ab", k=dice.randint(1, 12))
        for left, right in merges:
            merged, i = [], 0
            while i < len(tokens):
                pair = tokens[i : i + 2] == [left, right]
                merged.append(left + right if pair else tokens[i])
                i += 1 + pair
            tokens = merged
        assert automaton.encode("".join(word)) == tokens


def test_context_limits_against_direct_sums(spark):
    sizes = [0, 3, 3, 7, 1500, 1500, 4000, None]
    table = lengths.context_limits(lengths.length_histogram(spark.createDataFrame([(s,) for s in sizes], "n_tokens long"))).collect()
    sizes = [s or 0 for s in sizes]
    assert len(table) == len(set(sizes))
    for row in table:
        limit = row.context_limit
        assert row.documents == sizes.count(limit) and row.documents_over == sum(s > limit for s in sizes)
        assert row.tokens_kept == sum(min(s, limit) for s in sizes) and row.tokens_cut == sum(sizes) - row.tokens_kept
        assert row.share_within == pytest.approx(sum(s <= limit for s in sizes) / len(sizes))
    assert lengths.context_limits(lengths.length_histogram(spark.createDataFrame([], "n_tokens long"))).count() == 0


def test_secrets_behind_nested_layers():
    # Made-up credentials for the test.
    secret = "token = abcdefghijkl1234"
    wrapped = base64.b64encode(gzip.compress(base64.b64encode(gzip.compress(secret.encode())))).decode()
    text = f"é {wrapped} end"
    base, found = secrets.find_secrets(text)
    assert base == [] and found == [(2, 2 + len(wrapped.rstrip("=")), "assign")]
    escaped = "go password%3Dabcdefghijkl stop"
    assert secrets.find_secrets(escaped)[1] == [(3, 26, "assign")]
    assert secrets.find_secrets("\\u0041KIA" + "B" * 16)[1] == [(0, 25, "access")]
    assert secrets.find_secrets("TOKEN:abcdefghijkl AKIAABCDEFGHIJKLMN 0123456789abcdef")[0] == [
        (0, 18, "assign"), (19, 37, "access"), (38, 54, "hex")]
    assert secrets.find_secrets("%25%32%35 " * 3)[1] == []


def test_a_secret_is_reported_at_every_place():
    # Made-up credentials for the test.
    line = base64.b64encode(b"token = abcdefghijkl1234").decode()
    size = len(line)
    assert secrets.find_secrets(f"{line} and {line}\n{line}")[1] == [
        (at, at + size, "assign") for at in (0, size + 5, 2 * size + 6)]
    twice = base64.b64encode(f"{line} {line}".encode()).decode().rstrip("=")
    assert secrets.find_secrets(f"{twice}, {line}")[1] == [
        (0, len(twice), "assign"), (len(twice) + 2, len(twice) + 2 + size, "assign")]


@pytest.mark.parametrize("pack", [bytes, gzip.compress, bz2.compress, lzma.compress, zlib.compress])
@pytest.mark.parametrize("newline", ["\n", "\r\n", "\n    ", "\\n"])
def test_secrets_in_wrapped_base64(pack, newline):
    # Made-up credentials for the test.
    secret = b"a few words before the line break, token = abcdefghijkl1234567890 and more words"
    digits = base64.b64encode(pack(secret)).decode().rstrip("=")
    for width in (20, 64, 76):
        wrapped = newline.join(digits[i : i + width] for i in range(0, len(digits), width))
        for before, after in (("", ""), ("see:\n", "\nthe end"), ("key: ", "=\n")):
            assert secrets.find_secrets(before + wrapped + after)[1] == [
                (len(before), len(before) + len(wrapped), "assign")], (width, before)


@pytest.mark.parametrize("path", ["r/", "com/r/", "a-b_", "v1/x/y/"])
def test_secrets_in_base64_after_a_path(path):
    # Made-up credentials for the test.
    for data in (b"token = abcdefghijkl1234", gzip.compress(b"token = abcdefghijkl1234")):
        digits = base64.urlsafe_b64encode(data).decode().rstrip("=")
        assert secrets.find_secrets(f"example.{path}{digits} end")[1] == [
            (8 + len(path), 8 + len(path) + len(digits), "assign")]


def test_hyphens_at_line_breaks_are_no_secrets():
    assert secrets.find_secrets("a well-\nknown_word - and -----\n-----\nlong-winded-hyphenated-words-\nx") == ([], [])


def test_secret_rows_for_odd_texts(spark):
    rows = secrets.scan_documents(_docs(spark, [None, "", "secret: " + "x" * 12])).orderBy("doc_id").collect()
    assert [len(r.found) for r in rows] == [0, 0, 1]


def test_license_notices_with_changes(spark):
    notice = licenses.NOTICES["MIT grant"]
    changed = notice.replace("free of charge, ", "").replace("copy", "COPY").upper()
    rows = licenses.find_notices(_docs(spark, ["see this. " + changed + " and more", "no license", None, "Released under the MIT License."])).orderBy("doc_id").collect()
    assert [(r.doc_id, r.notice) for r in rows] == [(0, "MIT grant"), (3, "MIT")]
    assert rows[0].coverage > 0.9 and rows[0].start == 10 and rows[0].end == 10 + len(changed)


def _notices(*texts):
    index = licenses.NoticeIndex(licenses.NOTICES)
    found = [[] for _ in texts]
    for text, name, _, _, start, end in index.search(pa.array(texts), licenses.LEAST_COVERAGE):
        found[text].append((name, texts[text][start:end]))
    return found


GNU = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by "
       "the Free Software Foundation; either version {} of the License, or (at your option) any later version.")


@pytest.mark.parametrize(("text", "license"), [
    (GNU.format("General Public License", "2"), "GPL-2.0"),
    (GNU.format("General Public License", "3"), "GPL-3.0"),
    (GNU.format("Lesser General Public License", "2.1"), "LGPL-2.1"),
    (GNU.format("Lesser General Public License", "3"), "LGPL-3.0"),
    (GNU.format("Affero General Public License", "3"), "AGPL-3.0"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "CC-BY-NC-4.0"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "CC-BY-4.0"),
    ("Licensed under CC BY-NC-SA 4.0.", "CC-BY-NC-SA-4.0"),
])
def test_similar_licenses_are_told_apart(text, license):
    [found] = _notices(f"Some file. {text} More words.")
    assert [name.split()[0] for name, _ in found] == [license]


def test_full_license_texts():
    texts = {name: text for name, text in licenses.NOTICES.items() if name.endswith(" text")}
    assert {"ISC text", "Unlicense text", "CC0-1.0 text", "EPL-1.0 text", "Zlib text", "GPL-2.0 text"} <= texts.keys()
    for (name, text), found in zip(texts.items(), _notices(*(f"Preface here.\n{t}\nEpilogue." for t in texts.values())), strict=True):
        assert [n for n, _ in found] == [name]
        assert len(found[0][1]) > 0.98 * len(text.strip())


def test_full_texts_of_other_licenses_are_not_named():
    # Texts of sibling licenses, made up from those on file by changing the name.
    gpl, by = licenses.NOTICES["GPL-3.0 text"], licenses.NOTICES["CC-BY-3.0-US text"]
    affero = gpl.replace("GENERAL PUBLIC LICENSE", "AFFERO GENERAL PUBLIC LICENSE").replace("General Public License", "Affero General Public License")
    titled = "Creative Commons Legal Code\nAttribution{} 3.0 United States\n" + by
    texts = affero, by.replace("Attribution", "Attribution-NonCommercial", 1), titled.format("-NonCommercial"), titled.format("")
    names = [{name for name, _ in found} for found in _notices(*texts)]
    assert "GPL-3.0 text" not in names[0] and [("CC-BY-3.0-US text" in n) for n in names[1:]] == [False, False, True]


def test_quality_model_on_held_out_rows(spark):
    # Made-up prose and junk.
    dice = random.Random(2)
    prose = lambda: " ".join(dice.choices("the old river runs slow under a grey bridge near town".split(), k=40))
    junk = lambda: " ".join(w + dice.choice(["!!", "$$$", "***"]) for w in prose().upper().split())
    texts = [prose() if i % 2 else junk() for i in range(200)]
    docs = _docs(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)] + [(7, None), (None, 1)], "doc_id long, good int")
    scored = quality.score(docs, quality.fit(docs, labels, "good"))
    rows = {r.doc_id: r.score for r in scored.collect()}
    assert len(rows) == 202 and all((rows[i] >= 0.5) == (i % 2 == 1) for i in range(120, 200))
    empty = quality.fit(docs, labels.limit(0), "good")
    assert {r.score for r in quality.score(docs, empty).collect()} == {0.5}


def test_shingles_stay_within_texts():
    texts = pa.array(["a b c d", None, "a b c", "x A  b\nc D", "", "a"])
    words = hash_words(texts)
    assert (words.offsets == [0, 4, 4, 7, 12, 12, 13]).all()
    shingles = hash_shingles(words, 4)
    assert (shingles.offsets == [0, 1, 1, 2, 4, 4, 5]).all()
    assert shingles.hashes[0] == shingles.hashes[3] and len(set(shingles.hashes.tolist())) == 4
