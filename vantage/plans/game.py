"""In-game purchase report over a customer / order / line-item schema.

Binding: a player is a customer (``c_custkey``), a payer has an account
balance above ``PAYER_BALANCE``, the character race is the market segment;
a purchase is a line item, bought by the customer of its order, for
``l_extendedprice``, of the part it names, on its ship date.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.operators import monetisation as G
from vantage.operators.metrics import report_rows
from vantage.session import materialize
from vantage.sources.tables import read_table

PAYER_BALANCE = 5000.0


def players(spark: SparkSession, root: str) -> DataFrame:
    c = read_table(spark, root, "customer")
    return c.select(F.col("c_custkey").alias("player"),
                    F.coalesce(F.col("c_acctbal") > PAYER_BALANCE, F.lit(False)).alias("payer"),
                    F.col("c_mktsegment").alias("race"))


def purchases(spark: SparkSession, root: str) -> DataFrame:
    items = read_table(spark, root, "lineitem").select("l_orderkey", "l_partkey", "l_extendedprice", "l_shipdate")
    orders = read_table(spark, root, "orders").select("o_orderkey", "o_custkey")
    return items.join(orders, items["l_orderkey"] == orders["o_orderkey"]).select(
        F.col("o_custkey").alias("player"), F.col("l_partkey").alias("item"),
        F.col("l_extendedprice").alias("amount"), F.to_date("l_shipdate").alias("day"))


def items(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "part").select(F.col("p_partkey").alias("item"), F.col("p_name").alias("item_name"))


def payer_share(spark: SparkSession, root: str) -> DataFrame:
    """Players, payers and payer share overall and per race."""
    return G.payer_share(players(spark, root))


def purchase_amount_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of purchase amounts including zero-priced purchases."""
    li = read_table(spark, root, "lineitem").select(F.col("l_extendedprice").alias("amount"))
    return G.amount_summary(li)


def payer_purchase_activity(spark: SparkSession, root: str) -> DataFrame:
    """Positive purchases and spend per player for payers and non-payers."""
    return G.payer_activity(players(spark, root), purchases(spark, root))


def item_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Purchases, buyers and shares per item."""
    return G.item_popularity(players(spark, root), purchases(spark, root), items(spark, root))


def segment_purchase_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Players, buyers, paying buyers and spend ratios per race."""
    return G.segment_funnel(players(spark, root), purchases(spark, root))


def purchase_frequency_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Three equal tiers of frequent buyers by mean days between purchases."""
    return G.frequency_tiers(players(spark, root), purchases(spark, root), 25, 3)


def game_monetisation(spark: SparkSession, root: str) -> DataFrame:
    """The whole purchase report as long rows (report, key, metric, value).

    The purchase table (line items joined to their orders) is stored once and
    every section reads it.
    """
    pl, pu = players(spark, root), materialize(purchases(spark, root))
    parts = [
        report_rows(G.payer_share(pl), "payer_share", ["scope", "race"], ["players", "payers", "payer_share"]),
        report_rows(G.amount_summary(pu), "amount_summary", [],
                    ["purchases", "total", "min", "max", "mean", "median", "std", "zero_purchases", "zero_share"]),
        report_rows(G.payer_activity(pl, pu), "payer_activity", ["payer"],
                    ["players", "avg_purchases", "avg_amount"]),
        report_rows(G.item_popularity(pl, pu, items(spark, root)), "item_popularity", ["item"],
                    ["purchases", "buyers", "item_share", "user_share"]),
        report_rows(G.segment_funnel(pl, pu), "segment_funnel", ["race"],
                    ["players", "buyers", "paying_buyers", "purchases", "total_amount", "buy_share", "pay_share",
                     "purchases_per_buyer", "amount_per_purchase", "amount_per_buyer"]),
        report_rows(G.frequency_tiers(pl, pu, 25, 3), "frequency_tiers", ["tier"],
                    ["players", "payers", "payer_share", "avg_purchases", "avg_gap"]),
    ]
    return reduce(DataFrame.unionByName, parts)
