"""Cleaning and feature preparation.

Thresholds computed from the data (percentile limits, group means) are kept
in the plan as small per-group tables joined back to the rows, so a single
lazy plan cleans the table without any value passing through the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vantage.functions.calendar import season_of_month
from vantage.operators.joins import join_group_stats
from vantage.operators.quantiles import discrete_limits, linear_quantiles


def dedup_keep_smallest(df: DataFrame, id_col: str) -> DataFrame:
    """Among rows equal in every column except ``id_col``, keep the smallest id.

    Written as a grouping on all other columns, so the partial aggregate
    removes most copies before the shuffle.
    """
    others = [c for c in df.columns if c != id_col]
    kept = df.groupBy(*[F.col(f"`{c}`") for c in others]).agg(F.min(id_col).alias(id_col))
    return kept.select(*df.columns)


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """First row per key under an explicit ascending ordering (file order is not preserved).

    Written as an aggregate (``min_by`` of the row over the ordering), so
    partial aggregation keeps one candidate per key and task before the
    shuffle and a very frequent key does not become one large sort.  Nulls
    order first, as in an ascending sort.
    """
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(f"`{c}`") for c in others])
    order = F.struct(*[F.col(f"`{c}`") for c in order_by])
    kept = df.groupBy(*keys).agg(F.min_by(row, order).alias("_row"))
    return kept.select(*keys, *[F.col("_row")[c].alias(c) for c in others]).select(*df.columns)


def drop_ambiguous_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove every row of a key that occurs more than once."""
    single = df.groupBy(*keys).agg(F.count("*").alias("_n")).where(F.col("_n") == 1).select(*keys)
    return df.join(single, list(keys), "left_semi")


def trim_upper_quantile(df: DataFrame, value: str, q: float, by: Sequence[str] = (),
                        eligible: Column | None = None, method: str = "bracket") -> DataFrame:
    """Keep rows with ``value`` at most its group's linearly interpolated ``q`` quantile.

    ``eligible`` restricts both the rows the limit is computed from and the
    rows that are kept.  Rows of a group without a limit are dropped.
    """
    base = df if eligible is None else df.where(eligible)
    limits = linear_quantiles(base, value, [q], by, ["_limit"], method=method)
    if not by:
        return base.where(F.col(value) <= limits.select("_limit").scalar())
    return join_group_stats(base, limits, by).where(F.col(value) <= F.col("_limit")).drop("_limit")


def trim_percentile_bounds(df: DataFrame, bounds: dict[str, tuple[str, float]],
                           keep_null: Sequence[str] = (), inclusive: bool = False) -> DataFrame:
    """Keep rows inside discrete percentile limits computed over all rows.

    ``bounds`` maps a column to ``("upper", q)`` or ``("lower", q)``.  Limits
    are strict unless ``inclusive`` (a value tied with the limit is dropped).
    A null passes for columns listed in ``keep_null`` and fails otherwise.
    All limits come from the same passes and are attached as a scalar.
    """
    out = df.withColumn("_lim", discrete_limits(df, [(c, q) for c, (_, q) in bounds.items()]).scalar())
    for i, (col, (side, _)) in enumerate(bounds.items()):
        v, lim = F.col(col), F.col("_lim")[i]
        if side == "upper":
            ok = (v <= lim) if inclusive else (v < lim)
        elif side == "lower":
            ok = (v >= lim) if inclusive else (v > lim)
        else:
            raise ValueError(side)
        if col in keep_null:
            ok = v.isNull() | ok
        out = out.where(ok)
    return out.drop("_lim")


def impute_group_mean(df: DataFrame, col: str, by: Sequence[str], name: str) -> DataFrame:
    """``col`` when present, else the mean of ``col`` over rows with the same non-null ``by`` keys.

    A null key never matches and a group without values stays null.  The
    group means form a small table joined back, not a window over the rows.
    """
    means = (df.where(F.col(col).isNotNull()).groupBy(*by).agg(F.avg(col).alias("_mean"))
             .where(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in by))))
    return (join_group_stats(df, means, by, "left")
            .withColumn(name, F.coalesce(F.col(col).cast("double"), F.col("_mean"))).drop("_mean"))


def convert_currency(df: DataFrame, rates: DataFrame, amount: str, currency: str, day: str,
                     base: str, name: str, rate_day: str = "data", rate_currency: str = "cdx",
                     rate: str = "curs", nominal: str = "nominal") -> DataFrame:
    """Amount in the base currency: foreign amounts times that day's ``rate / nominal``.

    Base-currency amounts pass through; a foreign amount without a rate for
    its day becomes null.
    """
    r = rates.select(F.lower(F.trim(F.col(rate_currency))).alias("_rc"), F.col(rate_day).alias("_rd"),
                     (F.col(rate) / F.col(nominal)).alias("_rate"))
    joined = df.join(r, (df[currency] == r["_rc"]) & (df[day] == r["_rd"]), "left")
    converted = F.when(F.col(currency) == base, F.col(amount)).otherwise(F.col(amount) * F.col("_rate"))
    return joined.withColumn(name, converted).drop("_rc", "_rd", "_rate")


def calendar_features(df: DataFrame, day: str) -> DataFrame:
    """Month number and season of ``day``."""
    return (df.withColumn("month", F.month(day))
            .withColumn("season", season_of_month(F.col("month"))))
