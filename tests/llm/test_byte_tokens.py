"""Byte-level tokens against the library on whole texts, and the round trip."""

import os
import random

import numpy as np
import pytest

from vantage.llm import byte_tokens

TEXTS = ["", " ", "a", "The  cat\tsat. ", "it's don't'll 'S", "naïve café 日本語テスト", "🎉🎉 ½ ²3 \x1c\x1d x", "x<|endoftext|>y", "a" * 5000,
         " " * 5000, "\n" * 5000 + "end", "start" + " " * 4096 + "middle" + "\u3000" * 4100 + ".", "é\u0301 \r\n\r\n  x\x85\xa0y", None]


@pytest.fixture(scope="module")
def tokenizer():
    return byte_tokens.ByteTokenizer(byte_tokens.read_ranks(), length=7)


def test_documents_equal_the_library(spark, tokenizer):
    schema = "doc_id long, text string, key string, ids int, n_tokens int"
    docs = spark.createDataFrame([(i, t, "clash", 1, 2) for i, t in enumerate(TEXTS)] + [(None, "no id", "", 1, 2), (0, "", "", 1, 2)], schema)
    rows = byte_tokens.encode_documents(docs, byte_tokens.read_ranks()).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id] or ""
        ids = tokenizer.words.encode_ordinary(text)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert bytes(row.decoded) == text.encode()
    assert byte_tokens.encode_documents(docs.limit(0), byte_tokens.read_ranks()).count() == 0


def test_parts_give_the_tokens_of_the_whole_text(tokenizer):
    dice = random.Random(1)
    pieces = ["word", " ", "\n", "  ", "'s", "'", "12", ".", "é", "日", "\x1f", "\xa0", "\u2028", "\u1680", "\u200b", " " * 4096, "\t" * 4200]
    for _ in range(300):
        text = "".join(dice.choices(pieces, [9, 9, *[3] * 13, 1, 1], k=dice.randint(1, 200))) + "x" * dice.choice((0, 4096))
        parts = tokenizer.encode(text)
        assert np.concatenate(parts).tolist() == tokenizer.words.encode_ordinary(text)
        assert tokenizer.decode(parts) == text.encode()


def test_runs_longer_than_the_expression_can_match(tokenizer):
    text = "a" * 300_000 + " " * 2_000_000 + "b"
    assert tokenizer.decode(tokenizer.encode(text)) == text.encode()


def test_ranks_come_from_the_named_file():
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_tokens.RANK_FILE)
    assert byte_tokens.read_ranks(path) == byte_tokens.read_ranks()
