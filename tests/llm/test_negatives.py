"""Hard negatives against scoring every pair."""

import random
from math import floor, inf, isfinite, nan

import pytest
from pyspark.sql import functions as F

from vantage.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, score double"


def _every_pair(rows, asked, positives, wanted):
    """Expected rows, found by sorting all scores of each anchor."""
    known = {i: (label, [floor(256 * x) for x in v]) for i, v, label in rows
             if None not in (i, v, label) and all(x is not None and isfinite(x) for x in v)}
    found = []
    for a in filter(asked, known):
        scores = [(-sum(x * y for x, y in zip(known[a][1], v)), i, label) for i, (label, v) in known.items() if i != a]
        for p, positive, _ in [s for s in sorted(scores) if s[2] == known[a][0]][:positives]:
            window = [s for s in sorted(scores) if s[2] != known[a][0] and 30 * -p <= 100 * -s[0] <= 90 * -p]
            found += [(a, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(window[:wanted], 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [4096, 20])
def test_negatives_of_every_window(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block)
    dice = random.Random(2)
    centres = [[dice.gauss(0, 0.3) for _ in range(8)] for _ in range(3)]
    vector = lambda: [round(4 * (x + dice.gauss(0, 0.2))) / 4 for x in dice.choice(centres)]
    rows = [(i, vector(), i % 3) for i in range(150)]
    rows += [(i, rows[0][1], i % 3) for i in range(150, 200)]  # copies tie with each other
    rows += [(200, None, 1), (201, [None] * 8, 1), (205, [nan] * 8, 1), (210, [inf] * 8, 1), (215, vector(), None), (220, vector(), 9),
             (225, [0.0] * 8, 0), (230, vector()[:5], 2), (235, [], 1)]
    frame = spark.createDataFrame([(*r, "clash", 0.0) for r in rows], SCHEMA).repartition(3)
    for wanted, positives in ((10, 5), (2, 3)):
        got = negatives.mine_hard_negatives(frame, F.col("vec_id") % 5 == 0, positives, wanted).collect()
        assert sorted(map(tuple, got)) == _every_pair(rows, lambda i: i % 5 == 0, positives, wanted)


def test_repeated_rows_large_values_and_empty_tables(spark):
    big = [30000.0] * 300  # the score needs more than 53 bits
    rows = [(0, big, 1), (0, big, 1), (1, big, 1), (None, big, 1), (2, [x / 2 for x in big], 2), (2, [x / 2 for x in big], 2), (3, [1e30] * 300, 2)]
    frame = spark.createDataFrame([(*r, "", 0.0) for r in rows], SCHEMA)
    score = 300 * (256 * 30000) ** 2
    assert [tuple(r) for r in negatives.mine_hard_negatives(frame, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, score, score // 2)]
    assert negatives.mine_hard_negatives(frame.limit(0), F.lit(True)).count() == 0
    assert negatives.mine_hard_negatives(frame, F.lit(False)).count() == 0


def test_anchors_are_scored_in_parts(monkeypatch):
    import pyarrow as pa
    dice = random.Random(3)
    table = pa.table({"id": range(40), "label": [i % 2 for i in range(40)],
                      "vector": pa.array([[dice.choice((0, 1)) for _ in range(3)] for _ in range(40)], pa.list_(pa.float32()))})
    whole = negatives._compare(negatives._positives(5))(table, table)
    monkeypatch.setattr(negatives, "ANCHORS_AT_ONCE", 7)
    assert len(whole) == 200 and negatives._compare(negatives._positives(5))(table, table) == whole
