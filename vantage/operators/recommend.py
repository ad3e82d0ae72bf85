"""Recommending places to users by where customers of the same places go."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vantage.operators.quantiles import global_row_number
from vantage.session import materialize

#: Scores closer than this are equal; sums of fractions differ by less, depending on their order.
TIE = 1e-9


def recommend_by_shared_customers(orders: DataFrame, user: str, place: str, area: str, k: int = 5) -> DataFrame:
    """Up to ``k`` places per user that they haven't ordered from: ``user, rank, place, score``.

    Of the customers of a place s, the share who are customers of r too is the
    affinity of s to r.  A place's score for a user is the sum of affinities to
    it from all places of theirs.  Only places in an area where the user has
    ordered are candidates; equal scores go to the smaller place.

    Users with the same places and areas get the same recommendations, so pairs
    are counted and scores summed once for each such profile, not for each
    user.  Popular places share customers with nearly all others, so scoring
    all of these for each profile would grow with users times places.  Instead
    ``_candidates`` only takes places that can still be among the best.
    """
    rows = (orders.select(F.col(user).alias("user"), F.col(place).alias("name"), F.col(area).alias("area"))
            .where("name IS NOT NULL").distinct())
    # Numbers in the order of the names stand in for them until the end.
    names = materialize(global_row_number(rows.select("name").distinct(), ["name"], "place"), "places")
    visits = materialize(rows.join(names, "name").drop("name"), "visits")
    distinct = lambda column: F.array_sort(F.collect_set(column))
    users = materialize(visits.groupBy("user").agg(distinct("place").alias("places"), distinct("area").alias("areas")), "customers")
    profiles = materialize(users.groupBy("places", "areas").agg(F.min("user").alias("first"), F.count("*").alias("users"))
                           .withColumn("profile", F.monotonically_increasing_id()), "profiles")

    shared = materialize(profiles.select("users", "places", F.explode("places").alias("via")).select("via", "users", F.explode("places").alias("place"))
                         .groupBy("via", "place").agg(F.sum("users").alias("both")), "shared_customers")
    customers = shared.where("via = place").select("via", F.col("both").alias("customers"))
    affinity = materialize(shared.where("via != place").join(customers, "via")
                           .select("via", "place", (F.col("both") / F.col("customers")).alias("affinity")), "affinities")

    served = profiles.where("first IS NOT NULL").select("profile", "places", "areas")
    found = _candidates(served, affinity, visits.select("place", "area").distinct(), names.count() * TIE, k)
    scores = (found.join(served.select("profile", F.explode("places").alias("via")), "profile").join(affinity, ["via", "place"])
              .groupBy("profile", "place").agg(F.sum("affinity").alias("score")))
    downwards = Window.partitionBy("profile").orderBy(F.desc("score"), "place")
    lower = F.coalesce(F.lag("score").over(downwards) - F.col("score") >= TIE, F.lit(False)).cast("int")
    tiers = scores.withColumn("lower", lower).withColumn("tier", F.sum("lower").over(downwards))
    best = (tiers.withColumn("rank", F.row_number().over(Window.partitionBy("profile").orderBy("tier", "place")))
            .where(F.col("rank") <= k).join(names, "place")
            .groupBy("profile").agg(F.collect_list(F.struct("rank", F.col("name").alias("place"), "score")).alias("best")))
    return (users.join(profiles.join(best, "profile"), ["places", "areas"]).select("user", F.inline("best"))
            .withColumnsRenamed({"user": user, "place": place}))


def _candidates(profiles: DataFrame, affinity: DataFrame, found_in: DataFrame, margin: float, k: int) -> DataFrame:
    """``profile, place``: all places that can be among a profile's ``k`` best, or tie with them, and few others.

    Each place has a list of others per area, highest affinity first.  A
    profile of m places has m - 1 of its own in such a list at most, so k
    candidates score at least what stands at position k + m - 1.  A place that
    reaches this sum has an m-th of it in one of the m lists; only the tops of
    the lists down to there are read.  What is found so far and what the other
    lists can add at most then rule out most of these places.

    ``margin`` is how far a chain of ties can reach below the k-th score.
    """
    lists = Window.partitionBy("via", "area").orderBy(F.desc("affinity"), "place")
    ranked = materialize(affinity.join(found_in, "place").withColumn("position", F.row_number().over(lists)), "ranked_affinities")
    # Runs of 1, 2, 4, 8 and so on: reading down to a limit takes few runs and at most about twice the places wanted.
    runs = ranked.groupBy("via", "area", F.floor(F.log2("position")).alias("run")).agg(
        F.max("affinity").alias("top"), F.collect_list(F.struct("place", "affinity")).alias("entries"))

    wanted = (profiles.select("*", F.size("places").alias("m"), F.explode("places").alias("via"))
              .select("profile", "places", "m", "via", F.explode("areas").alias("area")))
    sure = (wanted.withColumn("position", F.col("m") + (k - 1)).join(ranked, ["via", "area", "position"])
            .groupBy("profile").agg(F.max("affinity").alias("sure")))
    read = (wanted.join(sure, "profile", "left").fillna(0.0, ["sure"])
            .withColumn("least", F.greatest((F.col("sure") - margin) / F.col("m"), F.lit(0.0)))
            .join(runs, ["via", "area"]).where("top >= least")
            .select("profile", "m", "sure", "least", "places", "via", F.explode(F.filter("entries", lambda e: e["affinity"] >= F.col("least"))).alias("e"))
            .where(~F.array_contains("places", F.col("e.place")))
            .select("profile", "m", "sure", "least", "via", "e.*"))
    # One shuffle serves the three steps; a place in several areas counts once.
    partial = (read.repartition("profile").groupBy("profile", "m", "sure", "least", "place", "via").agg(F.max("affinity").alias("affinity"))
               .groupBy("profile", "m", "sure", "least", "place").agg(F.sum("affinity").alias("sum"), F.count("*").alias("lists")))
    highest_first = Window.partitionBy("profile").orderBy(F.desc("sum"))
    kth = F.nth_value("sum", k).over(highest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    can_reach = F.col("sum") + (F.col("m") - F.col("lists")) * F.col("least")
    return (partial.withColumn("kth", F.greatest("sure", F.coalesce(kth, F.lit(0.0)))).where(can_reach >= F.col("kth") - margin)
            .select("profile", "place"))
