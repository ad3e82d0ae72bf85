"""In-game purchase metrics: payer share, purchase amounts, item popularity,
segment funnels and purchase-frequency tiers.

Inputs are a player table (one row per player with a payer flag and a
segment) and a purchase table (player, item, amount, day).  Purchases are
reduced to one row per player before they meet the player table, so a very
active player costs one row in every join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.operators.quantiles import equal_tiles, linear_quantiles
from vantage.session import materialize


def payer_share(players: DataFrame, segment: str = "race") -> DataFrame:
    """Players, payers and payer share overall (scope all) and per segment value (scope race)."""
    agg = [F.count("*").alias("players"), F.count_if(F.col("payer")).alias("payers")]
    overall = players.agg(*agg).select(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("race"),
                                       "players", "payers")
    per = players.groupBy(F.col(segment).alias("race")).agg(*agg).select(F.lit("race").alias("scope"), "race",
                                                                         "players", "payers")
    return overall.unionByName(per).withColumn("payer_share", F.col("payers") / F.col("players"))


def amount_summary(purchases: DataFrame, amount: str = "amount") -> DataFrame:
    """Count, total, min, max, mean, discrete median, sample std and zero-amount share.

    The discrete median uses the bracketed exact quantile, so memory stays
    bounded however many distinct amounts there are.
    """
    a = F.col(amount)
    median = linear_quantiles(purchases, amount, [0.5], (), ["median"], interpolation="discrete") \
        .select("median").scalar()
    return (purchases.agg(F.count("*").alias("purchases"), F.sum(a).alias("total"), F.min(a).alias("min"),
                          F.max(a).alias("max"), F.avg(a).alias("mean"), F.stddev_samp(a).alias("std"),
                          F.count_if(a == 0).alias("zero_purchases"), F.count(a).alias("_nonnull"))
            .withColumn("median", median)
            .withColumn("zero_share", F.try_divide(F.col("zero_purchases"), F.col("_nonnull")))
            .select("purchases", "total", "min", "max", "mean", "median", "std", "zero_purchases", "zero_share"))


def per_player(purchases: DataFrame) -> DataFrame:
    """One row per player: positive purchases, their spend and the spend of all purchases."""
    pos = F.col("amount") > 0
    return purchases.groupBy("player").agg(
        F.count_if(pos).alias("purchases"), F.sum(F.when(pos, F.col("amount"))).alias("positive_amount"),
        F.sum("amount").alias("total_amount"))


def payer_activity(players: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per payer flag: players, positive purchases per player and positive spend per player."""
    joined = players.join(per_player(purchases), "player", "left")
    return (joined.groupBy("payer")
            .agg(F.count_distinct("player").alias("players"),
                 F.coalesce(F.sum("purchases"), F.lit(0)).alias("_p"),
                 F.coalesce(F.sum("positive_amount"), F.lit(0.0)).alias("_a"))
            .select("payer", "players", (F.col("_p") / F.col("players")).alias("avg_purchases"),
                    (F.col("_a") / F.col("players")).alias("avg_amount")))


def item_popularity(players: DataFrame, purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Per item name: positive purchases, buyers and their shares of all purchases and buyers."""
    known = materialize(purchases.where(F.col("amount") > 0).join(players.select("player"), "player", "left_semi")
                        .select("player", "item"), "known_purchases")
    counted = known.join(items, "item")
    all_purchases = counted.select(F.count("*")).scalar()
    all_buyers = known.select(F.count_distinct("player")).scalar()
    return (counted.groupBy("item_name")
            .agg(F.count("*").alias("purchases"), F.count_distinct("player").alias("buyers"))
            .select(F.col("item_name").alias("item"), "purchases", "buyers",
                    (F.col("purchases") / all_purchases).alias("item_share"),
                    (F.col("buyers") / all_buyers).alias("user_share")))


def segment_funnel(players: DataFrame, purchases: DataFrame, segment: str = "race") -> DataFrame:
    """Per segment: players, buyers, paying buyers, purchases, spend and their ratios."""
    joined = players.where(F.col(segment).isNotNull()).join(per_player(purchases), "player", "left")
    buyer = F.coalesce(F.col("purchases"), F.lit(0)) > 0
    agg = joined.groupBy(F.col(segment).alias("race")).agg(
        F.count_distinct("player").alias("players"), F.count_if(buyer).alias("buyers"),
        F.count_if(buyer & F.col("payer")).alias("paying_buyers"),
        F.coalesce(F.sum("purchases"), F.lit(0)).cast("bigint").alias("purchases"),
        F.coalesce(F.sum(F.when(buyer, F.col("total_amount"))), F.lit(0.0)).alias("total_amount"))
    return agg.select(
        "race", "players", "buyers", "paying_buyers", "purchases", "total_amount",
        F.try_divide(F.col("buyers"), F.col("players")).alias("buy_share"),
        F.try_divide(F.col("paying_buyers"), F.col("buyers")).alias("pay_share"),
        F.try_divide(F.col("purchases"), F.col("buyers")).alias("purchases_per_buyer"),
        F.try_divide(F.col("total_amount"), F.col("purchases")).alias("amount_per_purchase"),
        F.try_divide(F.col("total_amount"), F.col("buyers")).alias("amount_per_buyer"))


def frequency_tiers(players: DataFrame, purchases: DataFrame, min_purchases: int = 25, n: int = 3) -> DataFrame:
    """Split frequent buyers into ``n`` equal tiers by mean days between purchases.

    The mean gap between consecutive purchase days telescopes to
    ``(last day - first day) / (dated purchases - 1)``, so no per-player
    window is needed (an undated purchase has no gap).  Ties are broken by the player key; earlier tiers take the
    remainder, as SQL NTILE does.
    """
    known = purchases.where(F.col("amount") > 0).join(players.select("player"), "player", "left_semi")
    per = (known.groupBy("player")
           .agg(F.count("*").alias("purchases"), F.count("day").alias("_dated"),
                F.min("day").alias("_first"), F.max("day").alias("_last"))
           .where(F.col("purchases") >= min_purchases)
           .withColumn("avg_gap", F.round(F.try_divide(F.datediff("_last", "_first"), F.col("_dated") - 1), 2)))
    tiered = equal_tiles(per, ["avg_gap", "player"], n, "tier").join(
        players.select("player", "payer"), "player")
    return (tiered.groupBy("tier")
            .agg(F.count("*").alias("players"), F.count_if(F.col("payer")).alias("payers"),
                 F.avg("purchases").alias("avg_purchases"), F.avg("avg_gap").alias("avg_gap"))
            .select("tier", "players", "payers", (F.col("payers") / F.col("players")).alias("payer_share"),
                    "avg_purchases", "avg_gap"))
