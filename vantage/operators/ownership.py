"""Following owners of owners to the company at the top.

Every company has at most one owner.  Instead of going up one owner at a time,
each round joins the paths found so far with themselves, which doubles their
length: a chain of a million companies takes 20 joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.session import materialize


def circle_heads(owners: DataFrame) -> DataFrame:
    """The smallest company of each circle of owners, as ``company_id``.

    ``low`` is the smallest company among the owners up to ``at``.  Paths that
    end drop out of the join.  Once a round lowers nothing, every path around a
    circle has seen all of it, and only a circle's smallest member is its own
    smallest owner.
    """
    paths = owners.select("company_id", F.col("owner_id").alias("at"), F.col("owner_id").alias("low"))
    while True:
        ahead = paths.select(F.col("company_id").alias("at"), F.col("at").alias("next"), F.col("low").alias("low_ahead"))
        paths = materialize(paths.join(ahead, "at").select(
            "company_id", F.col("next").alias("at"), F.least("low", "low_ahead").alias("low"),
            (F.col("low_ahead") < F.col("low")).alias("lowered")), "owner_circles")
        if paths.where("lowered").isEmpty():
            return paths.where(F.col("low") == F.col("company_id")).select("company_id")


def ultimate_owners(owners: DataFrame) -> DataFrame:
    """Add ``ultimate_owner_id`` and ``links``, the steps to it, to ``company_id, owner_id``.

    ``owners`` has one row per owned company and no company that owns itself.
    Owners that go round in a circle end at its smallest company, which is its
    own ultimate owner with 0 links.
    """
    owners = materialize(owners.select("company_id", "owner_id"), "owners")
    paths = owners.join(circle_heads(owners), "company_id", "left_anti").select(
        "company_id", F.col("owner_id").alias("top"), F.lit(1).alias("links"))
    moved = True
    while moved:
        above = paths.select(F.col("company_id").alias("top"), F.col("top").alias("next"), F.col("links").alias("more"))
        paths = materialize(paths.join(above, "top", "left").select(
            "company_id", F.coalesce("next", "top").alias("top"), (F.col("links") + F.coalesce("more", F.lit(0))).alias("links"),
            F.col("next").isNotNull().alias("moved")), "owner_paths")
        moved = not paths.where("moved").isEmpty()
    return owners.join(paths, "company_id", "left").select(
        "company_id", "owner_id", F.coalesce("top", "company_id").alias("ultimate_owner_id"),
        F.coalesce("links", F.lit(0)).alias("links"))
