"""Profiling and data-quality checks.

Each check is a single aggregate pass (or one shuffle on the key being
checked) whose result is reshaped into a long table with ``stack``; nothing
is collected to the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.operators.joins import join_group_stats
from vantage.operators.quantiles import linear_quantiles


def _stack(df: DataFrame, entries: list[tuple[str, list[str]]], names: list[str]) -> DataFrame:
    """Turn one wide row into one row per entry: (label, *columns)."""
    parts = []
    for label, cols in entries:
        parts.append(f"'{label}'")
        parts.extend(f"`{c}`" for c in cols)
    expr = f"stack({len(entries)}, {', '.join(parts)}) as ({', '.join(names)})"
    return df.selectExpr(expr)


def null_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Null count and null share of each column, in one pass."""
    cols = list(cols or df.columns)
    wide = df.agg(F.count("*").alias("_rows"),
                  *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    long = _stack(wide, [(c, [f"_n{i}", "_rows"]) for i, c in enumerate(cols)],
                  ["column_name", "nulls", "_rows"])
    return long.select("column_name", "nulls", F.try_divide(F.col("nulls"), F.col("_rows")).alias("null_share"))


def column_profile(df: DataFrame) -> DataFrame:
    """Type, position, row count and non-null count of every column."""
    fields = df.schema.fields
    wide = df.agg(F.count("*").alias("_rows"),
                  *[F.count(F.col(f"`{f.name}`")).alias(f"_n{i}") for i, f in enumerate(fields)])
    long = _stack(wide, [(f.name, [f"_n{i}", "_rows"]) for i, f in enumerate(fields)],
                  ["column_name", "non_null", "rows"])
    meta = {f.name: (i + 1, f.dataType.simpleString()) for i, f in enumerate(fields)}
    pos = F.create_map(*[x for n, (p, _) in meta.items() for x in (F.lit(n), F.lit(p))])
    typ = F.create_map(*[x for n, (_, t) in meta.items() for x in (F.lit(n), F.lit(t))])
    return long.select("column_name", pos[F.col("column_name")].cast("int").alias("position"),
                       typ[F.col("column_name")].alias("data_type"), "rows", "non_null")


def to_long(df: DataFrame, keys: Sequence[str], cols: Sequence[str], name: str = "column_name",
            value: str = "value", cast: str | None = "double") -> DataFrame:
    """Unpivot ``cols`` into (keys..., name, value) rows."""
    src = df.select(*keys, *[(F.col(c).cast(cast) if cast else F.col(c)).alias(c) for c in cols])
    return src.unpivot(list(keys), list(cols), name, value)


def numeric_summary(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """count, mean, std (n-1), min, linear quartiles and max per group and column."""
    long = to_long(df, by, cols).where(F.col("value").isNotNull())
    keys = [*by, "column_name"]
    moments = long.groupBy(*keys).agg(
        F.count("*").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    quarts = linear_quantiles(long, "value", [0.25, 0.5, 0.75], keys, ["p25", "median", "p75"])
    return (moments.join(quarts, keys)
            .select(*keys, "count", "mean", "std", "min", "p25", "median", "p75", "max"))


def null_rate_by_group(df: DataFrame, col: str, by: str) -> DataFrame:
    """Rows, null rows of ``col`` and their share per value of ``by``."""
    return (df.groupBy(by).agg(F.count("*").alias("rows"), F.count_if(F.col(col).isNull()).alias("nulls"))
            .withColumn("null_share", F.col("nulls") / F.col("rows")))


def domain_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct non-null values of each column with their row counts."""
    long = to_long(df, [], cols, value="value", cast="string")
    return long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count("*").alias("rows"))


def duplicate_report(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Rows, distinct rows, surplus copies and rows in duplicate groups (nulls compare equal)."""
    keys = list(keys or df.columns)
    groups = df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(F.count("*").alias("_n"))
    return (groups.agg(F.sum("_n").alias("rows"), F.count("*").alias("distinct_rows"),
                       F.sum(F.when(F.col("_n") > 1, F.col("_n")).otherwise(0)).alias("rows_in_duplicate_groups"))
            .select(F.coalesce("rows", F.lit(0)).alias("rows"), "distinct_rows",
                    F.coalesce(F.col("rows") - F.col("distinct_rows"), F.lit(0)).alias("surplus_copies"),
                    F.coalesce("rows_in_duplicate_groups", F.lit(0)).alias("rows_in_duplicate_groups"))
            .withColumn("surplus_share", F.try_divide(F.col("surplus_copies"), F.col("rows"))))


def key_uniqueness(df: DataFrame, col: str) -> DataFrame:
    """Non-null, distinct and repeated values of a candidate key, and the duplicate share."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("_n"))
    return (counts.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("non_null"), F.count("*").alias("distinct_values"),
                       F.count_if(F.col("_n") > 1).alias("repeated_values"))
            .withColumn("duplicate_share",
                        F.try_divide(F.col("non_null") - F.col("distinct_values"), F.col("non_null"))))


def key_overlap(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left-only, shared and right-only keys and each side's coverage (exact match)."""
    tagged = (left.select(F.col(key).alias("_k"), F.lit(1).alias("_l"), F.lit(0).alias("_r"))
              .unionByName(right.select(F.col(key).alias("_k"), F.lit(0).alias("_l"), F.lit(1).alias("_r"))))
    per_key = tagged.where(F.col("_k").isNotNull()).groupBy("_k").agg(F.max("_l").alias("_l"), F.max("_r").alias("_r"))
    counts = per_key.agg(F.count_if((F.col("_l") == 1) & (F.col("_r") == 0)).alias("left_only"),
                         F.count_if((F.col("_l") == 1) & (F.col("_r") == 1)).alias("shared"),
                         F.count_if((F.col("_l") == 0) & (F.col("_r") == 1)).alias("right_only"))
    return counts.select(
        "left_only", "shared", "right_only",
        F.try_divide(F.col("shared"), F.col("left_only") + F.col("shared")).alias("left_coverage"),
        F.try_divide(F.col("shared"), F.col("right_only") + F.col("shared")).alias("right_coverage"))


def percentile_of_score(df: DataFrame, value: str, scores: Sequence[float]) -> DataFrame:
    """Percentile rank of each score within ``value`` with ties averaged ('rank' kind).

    percentile = (below + at_or_below + [at_or_below > below]) * 50 / n.
    """
    parts = [F.count(F.col(value)).alias("_n")]
    for i, s in enumerate(scores):
        parts += [F.count_if(F.col(value) < s).alias(f"_b{i}"), F.count_if(F.col(value) <= s).alias(f"_a{i}")]
    wide = df.agg(*parts)
    long = _stack(wide, [(str(float(s)), [f"_b{i}", f"_a{i}", "_n"]) for i, s in enumerate(scores)],
                  ["score", "below", "at_or_below", "_n"])
    bump = F.when(F.col("at_or_below") > F.col("below"), 1).otherwise(0)
    return long.select(F.col("score").cast("double").alias("score"), "below", "at_or_below",
                       F.try_divide((F.col("below") + F.col("at_or_below") + bump) * 50.0, F.col("_n"))
                       .alias("percentile"))


def iqr_fences(df: DataFrame, value: str, by: Sequence[str], k: float = 1.5, floor: float | None = 0.0) -> DataFrame:
    """Per group: linear quartiles, IQR and the fences ``q1 - k*IQR`` (floored) and ``q3 + k*IQR``."""
    q = linear_quantiles(df, value, [0.25, 0.5, 0.75], by, ["q1", "median", "q3"])
    iqr = F.col("q3") - F.col("q1")
    lower = F.col("q1") - k * iqr
    if floor is not None:
        lower = F.greatest(F.lit(floor), lower)
    return q.select(*by, "q1", "median", "q3", iqr.alias("iqr"), lower.alias("lower_fence"),
                    (F.col("q3") + k * iqr).alias("upper_fence"))


def box_stats(df: DataFrame, value: str, by: Sequence[str], k: float = 1.5) -> DataFrame:
    """Box-plot statistics: quartiles, whiskers at the last values within k*IQR, outlier count."""
    fences = iqr_fences(df, value, by, k, floor=None)
    joined = join_group_stats(df.select(*by, value), fences, by)
    v = F.col(value)
    stats = joined.groupBy(*by).agg(
        F.count("*").alias("rows"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"), F.first("iqr").alias("iqr"),
        F.min(F.when(v >= F.col("lower_fence"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("upper_fence"), v)).alias("upper_whisker"),
        F.count_if((v < F.col("lower_fence")) | (v > F.col("upper_fence"))).alias("outliers"))
    return stats


def rule_violations(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Rows, zero and negative values with their shares and the sum of negatives per group."""
    v = F.col(value)
    return (df.groupBy(*by).agg(F.count("*").alias("rows"), F.count_if(v == 0).alias("zero_rows"),
                                F.count_if(v < 0).alias("negative_rows"),
                                F.coalesce(F.sum(F.when(v < 0, v)), F.lit(0.0)).alias("negative_sum"))
            .select(*by, "rows", "zero_rows", "negative_rows",
                    (F.col("zero_rows") / F.col("rows")).alias("zero_share"),
                    (F.col("negative_rows") / F.col("rows")).alias("negative_share"), "negative_sum"))
