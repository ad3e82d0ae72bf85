"""Recommended places against a plain computation, and how many places are scored for them."""

import random
from collections import defaultdict
from fractions import Fraction

from pyspark.sql import functions as F

from vantage.operators import recommend


def _plain(rows, k=5):
    """Score every place for every user with exact fractions."""
    places, areas, found_in, customers = (defaultdict(set) for _ in range(4))
    for user, place, area in rows:
        places[user].add(place)
        areas[user].add(area)
        found_in[place].add(area)
        customers[place].add(user)
    best = set()
    for user, own in places.items():
        scores = {r: sum(Fraction(len(customers[s] & customers[r]), len(customers[s])) for s in own)
                  for r in customers if r not in own and found_in[r] & areas[user]}
        top = sorted((-score, r) for r, score in scores.items() if score)[:k]
        best |= {(user, i, r, round(float(-score), 9)) for i, (score, r) in enumerate(top, 1)}
    return best


def _orders(seed=5, users=150, places=60):
    """Orders made up for the test: low places are popular, ties are common, and every ninth place is in two areas."""
    rng = random.Random(seed)
    rows = []
    for user in range(users):
        for _ in range(rng.choice((1, 1, 2, 3, 8))):
            place = min(int(rng.paretovariate(0.6)), places) - 1
            rows.append((f"u{user}", f"p{place:02}", (place + (rng.random() < 0.5 and place % 9 == 0)) % 3))
    return rows


def test_recommendations_equal_scoring_every_place(spark):
    rows = _orders()
    frame = spark.createDataFrame(rows, "who string, place string, city int")
    got = recommend.recommend_by_shared_customers(frame, "who", "place", "city").collect()
    assert {(r.who, r["rank"], r.place, round(r.score, 9)) for r in got} == _plain(rows)
    assert len(got) == len(_plain(rows))


def test_few_places_are_scored_for_customers_of_a_popular_one(spark, monkeypatch):
    # All go to one place and to one of 200 others, of which six are visited more often.
    rows = [(f"u{u}", place, 1) for u in range(400) for place in ("hub", f"p{u % 200 if u < 200 else u % 6:03}")]
    scored = []
    find = recommend._candidates
    monkeypatch.setattr(recommend, "_candidates", lambda *a: scored.append(find(*a)) or scored[-1])
    frame = spark.createDataFrame(rows, "who string, place string, city int")
    got = recommend.recommend_by_shared_customers(frame, "who", "place", "city")
    assert {(r.who, r["rank"], r.place, round(r.score, 9)) for r in got.collect()} == _plain(rows)
    # Scoring all places for the 200 profiles would take 39,800 pairs.
    assert scored[0].agg(F.count("*")).first()[0] <= 200 * 6
