"""Connected components by alternating large-star and small-star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node next to it."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them; edges run from larger to smaller."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionAll(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: ``node, component``.

    ``links`` has two columns of node keys.  Links with a null, links of a node
    to itself and repeated links add nothing; nodes without links don't occur in
    the result.  Each step only joins edges with one minimum per node, so a
    node with any number of neighbours can be split over tasks.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct()
    state = None
    while True:
        edges = materialize(_small_star(_large_star(edges)), "components")
        before, state = state, edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select("b", "b").distinct())
