"""Joining per-group statistics back to fact rows.

Thresholds, means and bounds computed per group are stored once.  Spark knows the
stored table's size in bytes, so it broadcasts a small one, which leaves the fact
rows where they are, and otherwise shuffles and splits skewed groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.session import materialize


def join_group_stats(rows: DataFrame, stats: DataFrame, keys: Sequence[str], how: str = "inner",
                     null_safe: bool = False) -> DataFrame:
    """Join ``stats`` (one row per group) to ``rows`` on ``keys``.

    ``null_safe`` makes a null key match a null key (a null group).  The
    result keeps the key columns of ``rows``.
    """
    keys = list(keys)
    stored = materialize(stats, "group_stats")
    if not keys:
        raise ValueError("use a scalar subquery for statistics without groups")
    if not null_safe:
        return rows.join(stored, keys, how)
    renamed = stored.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
                            *[c for c in stored.columns if c not in keys])
    cond = [rows[k].eqNullSafe(renamed[f"_key{i}"]) for i, k in enumerate(keys)]
    return rows.join(renamed, cond, how).drop(*[f"_key{i}" for i in range(len(keys))])
