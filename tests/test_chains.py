"""Chains of owners, visits that run over many slices, and forecasts, against plain computations on made-up rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from vantage.operators.forecast import outcome_probability
from vantage.operators.ownership import ultimate_owners
from vantage.operators.sequence import visits


def follow(owners, company):
    """The company at the top and the steps to it, one owner at a time."""
    path = [company]
    while path[-1] in owners and owners[path[-1]] not in path:
        path.append(owners[path[-1]])
    top = path[-1]
    if top in owners:
        top = min(path[path.index(owners[top]):])
    return top, path.index(top)


def test_owners_of_chains_and_circles(spark):
    dice = random.Random(3)
    owners = {i: i + 1 for i in range(1000, 1070)} | {7: 9, 9: 8, 8: 7, 1: 9, 2: 1, 5000: 5001, 5001: 5000}
    owners |= {i: j for i in range(100, 400) if (j := dice.randrange(100, 420)) != i}
    found = ultimate_owners(spark.createDataFrame(list(owners.items()), "company_id long, owner_id long")).collect()
    assert {r.company_id: (r.owner_id, r.ultimate_owner_id, r.links) for r in found} == {c: (o, *follow(owners, c)) for c, o in owners.items()}
    assert len(found) == len(owners)
    assert ultimate_owners(spark.createDataFrame([], "company_id long, owner_id long")).count() == 0


def test_visits_over_slices(spark):
    dice = random.Random(4)
    start, rows = dt.datetime(2025, 12, 1), []
    for user, events, gap in (("busy", 900, 31), ("steady", 300, 30), ("rare", 20, 500), ("once", 1, 1)):
        at = start
        for _ in range(events):
            at += dt.timedelta(minutes=dice.choice([0, 1, 30, gap]))
            rows.append((user, at, dice.choice(["page", "cart"]), dice.choice([None, "x"])))
    rows += rows[::7]
    expected, last = [], None
    for user, at, name, _ in sorted(set(rows), key=lambda r: r[:2]):
        if last is None or last[0] != user or at - last[2] > dt.timedelta(minutes=30):
            expected.append(last := [user, at, at, 0, 0])
        last[2], last[3], last[4] = at, last[3] + 1, last[4] + (name == "cart")
    frame = spark.createDataFrame(rows, "user string, at timestamp_ntz, name string, details string")
    for slices in (1, 5, 60):
        found = visits(frame, "user", "at", "30 minutes", {"carts": F.col("name") == "cart"}, slices)
        assert sorted(map(list, found.collect())) == sorted(expected)
    assert visits(frame.limit(0), "user", "at", "30 minutes", {}).count() == 0


def test_own_outcome_does_not_enter_the_forecast(spark):
    dice = random.Random(5)
    rows = [(i, dice.random() < (0.5 if i % 3 == 0 else 0.1), int(i % 3 == 0), i % 4) for i in range(600)]
    def scores(rows):
        frame = spark.createDataFrame(rows, "id long, bought boolean, funded int, size int")
        return {r.id: r.score for r in outcome_probability(frame, "id", "bought", ["funded", "size"]).collect()}
    first = scores(rows)
    changed = scores([(i, not b if i == 42 else b, f, s) for i, b, f, s in reversed(rows)])
    assert abs(first[42] - changed[42]) < 1e-9 and first != changed
    assert min(s for i, s in first.items() if i % 3 == 0) > max(s for i, s in first.items() if i % 3)
    assert abs(sum(first.values()) / 600 - sum(r[1] for r in rows) / 600) < 0.01
    assert scores([]) == {} and all(0 < s < 1 for s in scores([(1, None, 0, 0), (2, True, 1, 1)]).values())
