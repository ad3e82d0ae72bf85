"""The stages from raw documents to tokens."""

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from vantage.llm import bpe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, kept_id int, _row string, _quality double, row int, quality int"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", None, 1, "r", 0.5, 2, 3) for i, t in rows], SCHEMA).repartition(3)


def _texts(n, words=60, seed=1):
    dice = random.Random(seed)
    return [" ".join(dice.choices([f"w{i}" for i in range(900)], k=words)) for _ in range(n)]


def _left(stage, spark, docs):
    left = stage(spark, docs, "")
    assert left.columns == docs.columns
    return sorted([(r.doc_id, r.text) for r in left.collect()], key=str)


def test_exact_copies_go_by_row(spark):
    # An id that repeats stands for two texts, one of them a copy.
    rows = [(5, "clean text"), (5, "twice  said"), (3, "twice said"), (None, "twice said"), (None, "no id"), (None, "no id"), (9, None), (8, "")]
    assert _left(corpus_pipeline.drop_exact_copies, spark, _docs(spark, rows)) == sorted(
        [(5, "clean text"), (3, "twice said"), (None, "no id"), (8, "")], key=str)


def test_near_copies_go_by_row(spark):
    a, b, c, d = _texts(4)
    near = lambda text: text + " more"
    rows = [(5, near(a)), (5, b), (3, a), (None, near(c)), (7, c), (None, d), (1, None), (1, "")]
    assert _left(corpus_pipeline.drop_near_copies, spark, _docs(spark, rows)) == sorted(
        [(5, b), (3, a), (7, c), (None, d), (1, None), (1, "")], key=str)


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies])
def test_nothing_in_nothing_out(spark, stage):
    assert _left(stage, spark, _docs(spark, [(1, "a")]).limit(0)) == []


def test_whole_run(spark, tmp_path):
    good, item = _texts(40), _texts(1, 20, seed=2)[0]
    junk = ["@@ ## $$ " * 15 + str(i) for i in range(40)]
    rows = [*enumerate(good + junk), (100, good[0].replace(" ", "\n")), (101, good[1] + " end"), (102, f"{item} {good[2][:90]}")]
    _docs(spark, rows).select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 40), 0) for i in range(80) if i % 4]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in tokens) == list(range(40)) and all(r.n_tokens >= 60 for r in tokens)


def test_a_worker_gives_up_the_word_caches(spark):
    docs = _docs(spark, enumerate(_texts(30))).coalesce(1)
    bpe.encode_documents(docs, vocabulary := bpe.read_vocabulary()).count()

    def cached(batches):
        for _ in batches:
            pass
        tokenizer = bpe._tokenizer(vocabulary)
        yield pa.RecordBatch.from_pydict({"n": [len(tokenizer.known_words) + len(tokenizer.known_chunks) + len(tokenizer.automaton.arcs)]})

    assert docs.select("doc_id").mapInArrow(cached, "n long").first().n == 0
    tokenizer = bpe._tokenizer(vocabulary)
    tokenizer.encode(pa.array(["some words"]))
    assert tokenizer.known_words
    tokenizer.forget()
    assert not tokenizer.known_words and not tokenizer.known_chunks and not tokenizer.automaton.arcs
