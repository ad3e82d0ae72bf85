"""Exact percentiles by narrowing histograms, and what is counted below them."""

import math
import random
import struct

import pytest

from vantage.operators.quantiles import discrete_limits, narrowed_limits, ordered_bits
from vantage.plans.catalogue import prepare_catalogue, released_between


def test_bits_sort_like_the_values(spark):
    dice = random.Random(1)
    values = [0.0, 5e-324, 2.0**-1022, 1.7976931348623157e308, math.inf, 1.0, 2.0, 3.0, 8.0, 1 - 2**-53, 0.1]
    values += [dice.random() * 2.0 ** dice.randint(-1070, 1020) for _ in range(300)] + [2.0**e for e in range(-1070, 1020, 7)]
    frame = spark.createDataFrame([(v * s,) for v in values for s in (1, -1)], "v double")
    for row in frame.select("v", ordered_bits(frame["v"]).alias("bits")).collect():
        plain = struct.unpack("<q", struct.pack("<d", abs(row.v)))[0]
        assert row.bits == (-plain if row.v < 0 else plain)


def test_limits_against_sorting(spark):
    dice = random.Random(2)
    rows = [(dice.gauss(0, 1e6) if dice.random() < 0.9 else None, dice.choice([1, 1, 1, 2, 3, None]), None, 1e9 + i * 1e-6) for i in range(501)]
    wanted = [("a", 0.99), ("a", 0.01), ("b", 0.5), ("c", 0.5), ("d", 0.5), ("a", 0.0), ("a", 1.0), ("d", 0.002)]
    expected = []
    for column, q in wanted:
        values = sorted(r["abcd".index(column)] for r in rows if r["abcd".index(column)] is not None)
        expected.append(values[max(math.ceil(round(q * len(values), 9)), 1) - 1] if values else None)
    frame = spark.createDataFrame(rows, "a double, b int, c double, d double")
    assert discrete_limits(frame, wanted).first().limits == expected
    assert discrete_limits(frame.limit(0), [("a", 0.5)]).first().limits == [None]
    assert narrowed_limits(frame, wanted).first().limits == expected
    # Brackets that hold a few values only.
    assert discrete_limits(frame, wanted, accuracy=1_000_000).first().limits == expected


def test_limits_of_many_rows_do_not_take_every_value_apart(spark, monkeypatch):
    from vantage.operators import quantiles
    monkeypatch.setattr(quantiles, "ordered_bits", lambda value: pytest.fail("all values are taken apart"))
    frame = spark.range(300_000).selectExpr("(id * 7919) % 300000 / 8 AS a", "id % 11 AS b")
    wanted = [("a", 0.99), ("a", 0.01), ("b", 0.99), ("b", 0.5)]
    assert discrete_limits(frame, wanted).first().limits == [296_999 / 8, 2_999 / 8, 10.0, 5.0]


def test_games_of_a_period(spark):
    rows = [("NES", "a", 1999, "x", "9"), ("NES", "b ", 2000, "X", "tbd"), ("NES", "B", 2000, "x", "tbd"), ("PC", "c", 2013, "x", "8"), ("PC", "d", None, "x", "8")]
    raw = spark.createDataFrame([(p, n, y, g, 1.0, "1", "1", 1.0, 50, u, "E") for p, n, y, g, u in rows],
                                "Platform string, Name string, Year_of_Release int, Genre string, NA_sales double, EU_sales string, JP_sales string, "
                                "Other_sales double, Critic_Score int, User_Score string, Rating string")
    found = released_between(prepare_catalogue(raw)[0], 2000, 2013).select("platform", "name", "user_score_group").collect()
    assert sorted(map(tuple, found)) == [("NES", "b", "unknown"), ("PC", "c", "high")]
