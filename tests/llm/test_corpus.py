"""Duplicates, repeats, benchmark leaks and archives: operators that compare rows with each other."""

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from vantage.llm import contamination, exact, near, repeats, warc
from vantage.llm.components import connected_components
from vantage.llm.suffixes import common_prefix, sort_suffixes
from vantage.session import fresh_dir

SCHEMA = "doc_id long, text string, digest string, node long"


def _docs(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, "clash", 1) for i, t in enumerate(texts)], SCHEMA).repartition(5)


def test_exact_duplicates_against_grouping(spark):
    texts = ["a b", "a\t\n b", " a b", "a b ", None, "", "x", "a  b", " ", "\n"] + ["hot"] * 50
    rows = exact.exact_duplicates(_docs(spark, texts)).orderBy("doc_id").collect()
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    for row, text in zip(rows, plain, strict=True):
        assert (row.keep_id, row.group_size, row.kept) == (plain.index(text), plain.count(text), plain.index(text) == row.doc_id)
        assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact.exact_duplicates(_docs(spark, texts).limit(0)).count() == 0


def test_golomb_code_round_trip():
    import numpy as np
    dice = random.Random(3)
    for span in (10, 1000, 1 << 61):
        values = np.array(sorted(dice.sample(range(min(span, 1 << 40)), 9)), np.uint64)
        k, code = exact.golomb_encode(values, span)
        assert (exact.golomb_decode(code, k, len(values)) == values).all()


def test_near_duplicates_against_all_pairs(spark):
    dice = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "one two", "One  two", "alone"]
    for _ in range(4):
        base = dice.choices(words, k=60)
        for edits in range(9):
            copy = list(base)
            for at in dice.sample(range(60), edits // 2):
                copy[at] = dice.choice(words)
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 4]) for i in range(len(w) - 3)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    rows = near.near_duplicates(_docs(spark, texts), shingle_words=4).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == group and [r.n_shingles for r in rows] == [len(s) for s in sets]


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (5, 4)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == {**dict.fromkeys(range(21), 0), **dict.fromkeys(range(100, 130), 100)}


@pytest.mark.parametrize("at_once", [1 << 15, 3])
def test_repeats_against_every_window(spark, monkeypatch, at_once):
    monkeypatch.setattr(repeats, "CONTEXTS_PER_TASK", at_once)
    dice, length = random.Random(5), 24
    letters = lambda n: "".join(dice.choices("abcdé", k=n))
    passage = letters(40)
    texts = [letters(dice.randint(0, 30)) + passage[dice.randint(0, 9) : dice.randint(20, 40)] + letters(dice.randint(0, 30)) for _ in range(40)]
    texts += [None, "", "a" * 60, texts[0], passage]
    data, seen = [(t or "").encode() for t in texts], {}
    for text in data:
        for i in range(len(text) - length + 1):
            seen[text[i : i + length]] = seen.get(text[i : i + length], 0) + 1
    for row in repeats.remove_repeats(_docs(spark, texts), length).collect():
        text = data[row.doc_id]
        gone = {j for i in range(len(text) - length + 1) if seen[text[i : i + length]] > 1 for j in range(i, i + length)}
        assert bytes(row.kept) == bytes(b for i, b in enumerate(text) if i not in gone)
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(text), len(gone), sum(i - 1 not in gone for i in gone))


def test_suffix_order_with_long_common_prefixes():
    dice = random.Random(6)
    strings = [b"x" * 50 + bytes(dice.choices(b"ab", k=dice.randint(0, 90))) for _ in range(200)] + [b"x" * 50] * 3
    order, shared = sort_suffixes(strings, 50)
    assert [strings[i] for i in order] == sorted(strings) and sorted(order) == list(range(203))
    assert shared[1:] == [common_prefix(strings[a], strings[b]) for a, b in zip(order[:-1], order[1:], strict=True)]


def test_benchmark_leaks(spark):
    dice = random.Random(7)
    text = lambda n: " ".join(dice.choices([f"v{i}" for i in range(900)], k=n))
    items = [text(n) for n in (12, 30, 30, 55)]
    changed = items[3].split()
    changed[2] = "other"
    texts = [text(80), f"{text(30)}\n{items[1].upper()}! {text(9)}", items[0], " ".join(changed) + " " + text(40), None, "", f"{items[2][:60]} {text(50)}"]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "")], "item_id long, text string")
    for at_once in (20_000, 2):
        rows = contamination.leaked_items(_docs(spark, texts), benchmark, items_per_pass=at_once).orderBy("doc_id").collect()
        assert [(r.doc_id, r.item_id) for r in rows] == [(1, 1), (2, 0), (3, 3)]
        assert rows[0].similarity == 1 and rows[0].first_word == 30 and 0.8 <= rows[2].similarity < 1


def test_documents_shorter_than_the_benchmark_item():
    import pyarrow as pa
    words = [f"w{i}" for i in range(20)]
    index = contamination.index_items(pa.array([" ".join(words)]))
    texts = [" ".join(w) for w in (words[:-1], words[1:], words[:17], words[:16], words[:10])] + ["", " ".join(["x", *words, "y"])]
    found = [*contamination.find_items(pa.array(texts), index, contamination.known_shingles(index))]
    assert found == [(0, 0, 15 / 16, 0, 19), (1, 0, 15 / 16, 0, 19), (2, 0, 13 / 16, 0, 17), (6, 0, 1.0, 1, 20)]


def test_leaks_are_dropped_without_a_unique_id(spark, tmp_path):
    passage = " ".join(f"w{i}" for i in range(20))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(None, passage), (None, "clean"), (5, passage), (5, "other text")], "doc_id long, text string")
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert sorted(r.text for r in left) == ["clean", "other text"]


def test_archives_round_trip_and_repeat_exactly(spark):
    pages = [(1, "http://a/ b", "x" * 200), (2, None, "x" * 200), (3, "u", None), (4, "u", "short"), (5, "u", "short"), (6, "ü", "é" * 99), (None, "u", "x" * 200)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    contents = []
    for _ in range(2):
        folder = fresh_dir(spark, "archives")
        manifest = warc.write_archives(frame.repartition(3), folder, shard_bytes=300, file_bytes=400)
        rows = {r.record_id: r for r in warc.read_archives(manifest, folder).collect()}
        assert len(rows) == len(pages) == manifest.agg(F.sum("records")).first()[0]
        assert {k: r.refers_to for k, r in rows.items() if r.record_type == "revisit"} == {"2": "1", "": "1"}
        assert bytes(rows["6"].payload) == ("é" * 99).encode() and rows["2"].payload_bytes == 200
        store, root = warc.open_folder(folder)
        contents.append({f: store.open_input_file(f"{root}/{f}").read() for f in (r.file for r in manifest.collect())})
    assert contents[0] == contents[1]
    assert warc.write_archives(frame.limit(0), fresh_dir(spark, "archives")).count() == 0


def test_archives_are_cut_by_bytes(spark):
    """Neighbouring large pages, made up for the test, go to different shards, and a shard's files end by compressed size."""
    noise = random.Random(6)
    rows = [(i, "u", "".join(noise.choices("abcdefgh", k=20_000 if i < 40 else 10))) for i in range(2000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = fresh_dir(spark, "archives")
    files = warc.write_archives(pages, folder, shard_bytes=100_000, file_bytes=20_000).collect()
    shards = Counter(f.file.split("-")[1] for f in files)
    assert len(shards) >= 8 and max(shards.values()) > 1
    assert max(f.bytes for f in files) < 20_000 + 10_000
    assert sum(f.records for f in files) == 2000


def test_benchmark_in_several_passes(spark):
    items = [(i, " ".join(f"w{i}x{j}" for j in range(12))) for i in range(9)]
    docs = spark.createDataFrame([(i, f"before {text} after") for i, text in items], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.leaked_items(docs, benchmark, items_per_pass=2).select("doc_id", "item_id").collect()
    assert sorted(map(tuple, found)) == [(i, i) for i in range(9)]
