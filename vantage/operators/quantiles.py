"""Quantiles, global ranks and rank tests that stay distributed.

Exact quantiles (linear or discrete) are found in two passes with bounded
memory: a ``percentile_approx`` sketch brackets each target rank, then only
the values inside the bracket are ranked exactly.  Spark's map-based
``percentile`` / ``percentile_disc`` remain available for inputs with few
distinct values, and ``approx_quantiles`` serves bounded-error reports.

Ordering a whole column (rank sums, equal-count tiers) must not pull every
row into one task, which an unpartitioned window would do.  ``prefix_totals``
instead range-partitions the rows on the ordering key into equal-depth
slices, takes running totals inside each slice (a window partitioned by
slice) and adds the totals of all earlier slices, a table with one row per
slice.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vantage.functions.stats import normal_sf
from vantage.operators.joins import join_group_stats
from vantage.session import materialize


def linear_quantiles(df: DataFrame, value: str, qs: Sequence[float], by: Sequence[str] = (),
                     names: Sequence[str] | None = None, accuracy: int = 100_000,
                     method: str = "bracket", interpolation: str = "linear",
                     few_groups: bool = False) -> DataFrame:
    """Exact linearly interpolated quantiles (NumPy's default) of ``value`` per group.

    Nulls are ignored; null group keys form a group.  Memory stays bounded
    however large a group is: a first pass sketches each group
    (``percentile_approx``, rank error at most ``rows / accuracy``) and
    brackets every target rank with a margin of three times that error; a
    second pass counts the values below each bracket and keeps only the
    distinct values inside it, which are ranked exactly.  Groups smaller than
    ``4 * accuracy`` rows use the whole group as the bracket.  Returns ``by``
    columns plus one column per quantile.

    ``method="counts"`` uses Spark's ``percentile`` instead, which merges a
    map of distinct values per group in one task: the cheaper choice when
    values are few distinct integers (events or pages per user).

    ``interpolation="discrete"`` returns SQL ``percentile_disc`` values: the
    smallest value whose cumulative share reaches q.

    The per-group brackets are joined back to the rows by broadcast.  Pass
    ``few_groups=True`` when the caller knows the groups are a short fixed
    list (for example currencies already filtered to a list); otherwise the
    group count is checked first.
    """
    if interpolation not in ("linear", "discrete"):
        raise ValueError(interpolation)
    by = list(by)
    qs = [float(q) for q in qs]
    names = list(names or [f"q{int(round(q * 100)):02d}" for q in qs])
    if method == "counts" and interpolation == "linear":
        arr = F.percentile(F.col(value).cast("double"), qs).alias("_qs")
        agg = df.where(F.col(value).isNotNull()).groupBy(*by).agg(arr)
        return agg.select(*by, *[F.col("_qs")[i].alias(n) for i, n in enumerate(names)])
    if method == "counts":
        agg = df.where(F.col(value).isNotNull()).groupBy(*by).agg(
            *[discrete_percentile(value, q).alias(n) for q, n in zip(qs, names)])
        return agg
    if method != "bracket":
        raise ValueError(method)
    v = F.col(value).cast("double")
    base = df.where(F.col(value).isNotNull()).select(*by, v.alias("_v"))
    eps = 3.0 / accuracy
    probs = [p for q in qs for p in (max(0.0, q - eps), min(1.0, q + eps))]
    small = 4 * accuracy
    sketch = base.groupBy(*by).agg(F.count("*").alias("_n"), F.percentile_approx("_v", probs, accuracy).alias("_s"))
    edges = [F.when(F.col("_n") >= small, F.col("_s")[j]).alias(f"_e{j}") for j in range(len(probs))]
    bounds = sketch.select(*by, "_n", *edges)
    if by and few_groups:
        renamed = bounds.select(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(by)],
                                *[c for c in bounds.columns if c not in by])
        joined = base.join(F.broadcast(renamed), [base[c].eqNullSafe(renamed[f"_g{i}"]) for i, c in enumerate(by)])
    elif by:
        joined = join_group_stats(base, bounds, by, null_safe=True)
    else:
        row = bounds.select(F.struct(*bounds.columns).alias("_row")).scalar()
        joined = base.withColumn("_row", row).select("_v", "_row.*")
    # For every quantile a value is either below its bracket (key null), inside
    # it (key = value) or above it (dropped); partial aggregation collapses
    # the below-bracket rows before the shuffle.
    entries = []
    for i in range(len(qs)):
        lo, hi = F.col(f"_e{2 * i}"), F.col(f"_e{2 * i + 1}")
        inside = lo.isNull() | (F.col("_v") >= lo)
        keep = hi.isNull() | (F.col("_v") <= hi)
        entries.append(F.when(keep, F.struct(F.lit(i).alias("_i"), F.when(inside, F.col("_v")).alias("_k"))))
    emitted = joined.select(*by, "_n", F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("_e"))
    counted = emitted.groupBy(*by, "_n", "_e._i", "_e._k").agg(F.count("*").alias("_c"))
    upto = (Window.partitionBy(*by, "_i").orderBy(F.col("_k").asc_nulls_first())
            .rowsBetween(Window.unboundedPreceding, 0))
    q_of = F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1)
    if interpolation == "linear":
        pos = q_of * (F.col("_n") - 1)
        k0, frac = F.floor(pos), pos - F.floor(pos)
    else:
        k0, frac = F.greatest(F.ceil(q_of * F.col("_n")) - 1, F.lit(0)), F.lit(0.0)
    ranked = (counted.withColumn("_r", F.sum("_c").over(upto))
              .withColumn("_k0", k0).withColumn("_frac", frac))
    # _r is the number of values <= _k; the value at 0-based rank j is the
    # smallest _k with _r >= j + 1.
    at = ranked.groupBy(*by, "_i").agg(
        F.min(F.when(F.col("_k").isNotNull() & (F.col("_r") >= F.col("_k0") + 1), F.col("_k"))).alias("_a"),
        F.min(F.when(F.col("_k").isNotNull() & (F.col("_r") >= F.col("_k0") + 2), F.col("_k"))).alias("_b"),
        F.first("_frac").alias("_f"))
    result = F.when(F.col("_f") == 0, F.col("_a")).otherwise(F.col("_a") + F.col("_f") * (F.col("_b") - F.col("_a")))
    per = at.withColumn("_q", result)
    return per.groupBy(*by).agg(*[F.first(F.when(F.col("_i") == i, F.col("_q")), ignorenulls=True).alias(n)
                                  for i, n in enumerate(names)])


def discrete_percentile(col: str, q: float) -> Column:
    """Smallest value whose cumulative share reaches ``q`` (SQL ``percentile_disc``)."""
    return F.expr(f"percentile_disc({float(q)}) WITHIN GROUP (ORDER BY `{col}`)").cast("double")


def ordered_bits(value: Column) -> Column:
    """A double's 64 bits as an integer that sorts like the double; NaN comes last.

    Exponent and fraction are taken apart with exact powers of two.
    """
    v = value.cast("double")
    size = F.abs(v)
    power = lambda e: F.pow(F.lit(2.0), e)
    guess = F.floor(F.log2(size))
    exponent = guess - F.when(power(guess) > size, 1).otherwise(0) + F.when(power(guess + 1) <= size, 1).otherwise(0)
    fraction = lambda e: ((size / power(e) - 1) * 2.0**52).cast("bigint")
    bits = (F.when(size == 0, F.lit(0)).when(size < 2.0**-1022, (size / 2.0**-1074).cast("bigint"))
            .when(size <= 1.7976931348623157e308, (exponent + 1023) * (1 << 52) + fraction(exponent)).otherwise(F.lit(2047 << 52)))
    return F.when(F.isnan(v), F.lit((1 << 63) - 1)).otherwise(F.when(v < 0, -bits).otherwise(bits)).cast("bigint")


def discrete_limits(df: DataFrame, wanted: Sequence[tuple[str, float]], accuracy: int = 10_000) -> DataFrame:
    """Exact discrete percentiles of several columns: one row, with column ``limits`` in the order of ``wanted``.

    Each is the smallest value whose cumulative share of the non-null values
    reaches the percentile, null without values.  A sketch of each column
    (rank error at most ``rows / accuracy``) brackets the percentiles; then
    values below a bracket are only counted and those inside it are ranked.
    Should a bracket miss its percentile, ``narrowed_limits`` finds them all.
    ``df`` is read three times, so it should be stored.
    """
    columns = list(dict.fromkeys(c for c, _ in wanted))
    rows = df.select(*[F.col(c).cast("double").alias(f"v{j}") for j, c in enumerate(columns)])
    at = [columns.index(c) for c, _ in wanted]
    edges = [[max(q - 3 / accuracy, 0.0), min(q + 3 / accuracy, 1.0)] for _, q in wanted]
    sketch = rows.agg(*[F.count(f"v{j}") for j in range(len(columns))],
                      *[F.percentile_approx(f"v{j}", e, accuracy) for j, e in zip(at, edges)]).first()
    ranks = [max(math.ceil(Decimal(str(q)) * sketch[j]), 1) for j, (_, q) in zip(at, wanted)]
    # Columns without values have no bracket, and null as their limit.
    brackets = {i: (F.col(f"v{j}"), *sketch[len(columns) + i]) for i, j in enumerate(at) if sketch[j]}
    limits = [F.lit(None)] * len(wanted)
    if brackets:
        below = rows.agg(*[F.count_if(v < F.lit(low)) for v, low, _ in brackets.values()]).first()
        inside = {i: v.between(F.lit(low), F.lit(high)) for i, (v, low, high) in brackets.items()}
        entries = [F.when(inside[i], F.struct(F.lit(i).alias("i"), v.alias("value"))) for i, (v, *_) in brackets.items()]
        counts = (rows.where(reduce(Column.__or__, inside.values())).select(F.inline(F.array_compact(F.array(*entries))))
                  .groupBy("i", "value").agg(F.count("*").alias("n")))
        missing = F.create_map(*[F.lit(x) for i, n in zip(brackets, below) for x in (i, ranks[i] - n)])[F.col("i")]
        upto = F.sum("n").over(Window.partitionBy("i").orderBy("value"))
        found = dict(counts.withColumn("upto", upto).where(F.col("upto") >= missing).groupBy("i").agg(F.min("value")).collect())
        if any(i not in found or n >= ranks[i] for i, n in zip(brackets, below)):
            return narrowed_limits(df, wanted)
        limits = [F.lit(found.get(i)) for i in range(len(wanted))]
    return df.sparkSession.range(1).select(F.array(*limits).cast("array<double>").alias("limits"))


def narrowed_limits(df: DataFrame, wanted: Sequence[tuple[str, float]]) -> DataFrame:
    """What ``discrete_limits`` returns, by narrowing histograms: slower, but independent of a sketch.

    The values' bits are counted 22, 21 and 21 at a time: each pass over the
    rows only looks at values that share the bits found before.  So whatever
    the number of rows or of distinct values, no more than four million counts
    per percentile are ever kept.
    """
    keys = {c: f"bits_{i}" for i, c in enumerate(dict.fromkeys(c for c, _ in wanted))}
    rows = df.select(*[F.col(c).cast("double").alias(f"{k}_value") for c, k in keys.items()],
                     *[ordered_bits(F.col(c)).alias(k) for c, k in keys.items()])
    found, above = None, 64
    for shift in (42, 21, 0):
        # The scalar is bound to a column once, so that the pass before runs once.
        known = rows if found is None else rows.withColumn("found", found)
        entries = []
        for i, (c, _) in enumerate(wanted):
            here = F.col(f"{keys[c]}_value").isNotNull()
            if found is not None:
                here &= F.shiftright(keys[c], above) == F.col("found")[i]["bits"]
            entries.append(F.when(here, F.struct(F.lit(i).alias("i"), F.shiftright(keys[c], shift).alias("bits"), F.col(f"{keys[c]}_value").alias("value"))))
        counts = (known.select(F.explode(F.array_compact(F.array(*entries))).alias("e")).groupBy("e.i", "e.bits")
                  .agg(F.count("*").alias("n"), F.min("e.value").alias("value")))
        upto = F.sum("n").over(Window.partitionBy("i").orderBy("bits"))
        share = F.array(*[F.lit(str(q)).cast("decimal(18,17)") for _, q in wanted])[F.col("i")]
        if found is None:
            rank = F.greatest(F.ceil(share * F.sum("n").over(Window.partitionBy("i"))), F.lit(1))
        else:
            rank = F.array(*[last[i]["rank"] for i in range(len(wanted))])[F.col("i")]
            counts = counts.withColumn("found", found)
        ranked = counts.withColumn("upto", upto).withColumn("rank", rank).where("upto >= rank").groupBy("i").agg(
            F.min_by(F.struct("bits", "value", (F.col("rank") - F.col("upto") + F.col("n")).alias("rank")), "bits").alias("at"))
        row = ranked.agg(F.map_from_entries(F.collect_list(F.struct("i", "at"))).alias("at")).select(
            F.array(*[F.col("at")[i] for i in range(len(wanted))]).alias("at"))
        found, last, above = row.scalar(), F.col("found"), shift
    return row.select(F.transform("at", lambda x: x["value"]).alias("limits"))


def approx_quantiles(df: DataFrame, value: str, qs: Sequence[float], by: Sequence[str] = (),
                     accuracy: int = 10000) -> DataFrame:
    """Bounded-error quantiles: each value's rank is within ``rows / accuracy`` of the target.

    One row per group and quantile, with the group's exact row count.
    """
    agg = df.groupBy(*by).agg(
        F.count("*").alias("rows"),
        F.percentile_approx(F.col(value), [float(q) for q in qs], accuracy).alias("_qs"))
    return (agg.select(*by, "rows", F.posexplode("_qs").alias("_i", "value"))
               .withColumn("q", F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1))
               .select(*by, "q", "rows", F.col("value").cast("double").alias("value")))


def prefix_totals(df: DataFrame, order_by: Sequence[str], weights: Sequence[str],
                  slices: int | None = None) -> DataFrame:
    """Add ``<w>_before``: the total of each weight over all rows ordered before this one.

    Rows are ordered by ``order_by`` ascending with nulls last; ``order_by``
    should identify a row (ties share no position).  The rows are
    range-partitioned on the whole ordering key into equal-depth slices, so
    rows tied on the first column are still split by the later ones.  Running
    totals are taken within each slice (a window partitioned by slice) and
    the totals of all earlier slices (a table with one row per slice) are
    added, so no task orders the whole input.  The sliced input, normally
    already reduced to one row per value or entity, is stored once because
    the slice totals and the running totals both read it.
    """
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c).asc_nulls_last() for c in order_by]
    sliced = materialize(df.repartitionByRange(n, *order).withColumn("_b", F.spark_partition_id()), "ranked")
    totals = sliced.groupBy("_b").agg(*[F.sum(w).alias(f"_t_{w}") for w in weights])
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_b", *[F.coalesce(F.sum(f"_t_{w}").over(earlier), F.lit(0)).alias(f"_o_{w}")
                                    for w in weights])
    within = Window.partitionBy("_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # One row per slice: a proven bound, so broadcasting it is safe.
    out = sliced.join(F.broadcast(offsets), "_b")
    for w in weights:
        out = out.withColumn(f"{w}_before",
                             F.col(f"_o_{w}") + F.coalesce(F.sum(w).over(within), F.lit(0)))
    return out.drop("_b", *[f"_o_{w}" for w in weights])


def global_row_number(df: DataFrame, order_by: Sequence[str], name: str = "row_number",
                      slices: int | None = None) -> DataFrame:
    """1-based position of each row in the total order of ``order_by`` (nulls last)."""
    out = prefix_totals(df.withColumn("_one", F.lit(1)), order_by, ["_one"], slices)
    return out.withColumn(name, F.col("_one_before") + 1).drop("_one", "_one_before")


def equal_tiles(df: DataFrame, order_by: Sequence[str], n: int, name: str = "tile",
                slices: int | None = None) -> DataFrame:
    """SQL ``NTILE(n)`` over the whole table ordered by ``order_by`` (nulls last), without a global sort task."""
    ranked = global_row_number(df, order_by, "_pos", slices)
    ranked = ranked.withColumn("_total", ranked.select(F.count("*")).scalar())
    return ranked.withColumn(name, ntile_of(F.col("_pos"), F.col("_total"), n)).drop("_pos", "_total")


def ntile_of(position: Column, total: Column, n: int) -> Column:
    """SQL ``NTILE(n)`` from a 1-based position: earlier tiles take the remainder."""
    q = F.floor(total / n)
    rem = total - q * n
    big = rem * (q + 1)
    return (F.when(position <= big, F.floor((position - 1) / (q + 1)) + 1)
            .otherwise(rem + F.floor((position - big - 1) / q) + 1)).cast("int")


def mann_whitney(values: DataFrame, value: str, first: str, alternative: str = "greater",
                 by: Sequence[str] = (), slices: int | None = None) -> DataFrame:
    """Mann-Whitney U of the first sample with the tie-corrected normal approximation.

    ``values`` holds one row per observation; ``first`` is a boolean column,
    true for sample 1.  Observations are reduced to counts per distinct value
    (per group) before ranking, so a hot value costs one row.  With ``by``,
    every group is a separate comparison, all ranked in one pass: rows are
    ordered by (group, value) and each group's running totals start from the
    total of the groups before it.  Returns per group: n1, n2, u (U of sample
    1) and p_value (continuity correction 0.5).
    """
    by = list(by)
    counts = (values.where(F.col(value).isNotNull())
              .groupBy(*by, F.col(value).cast("double").alias("_v"))
              .agg(F.count("*").alias("_t"), F.count_if(F.col(first)).alias("_t1")))
    ranked = prefix_totals(counts, [*by, "_v"], ["_t"], slices)
    if by:
        starts = ranked.groupBy(*by).agg(F.min("_t_before").alias("_start"))
        ranked = join_group_stats(ranked, starts, by, null_safe=True) \
            .withColumn("_t_before", F.col("_t_before") - F.col("_start"))
    stats = ranked.groupBy(*by).agg(
        F.sum("_t1").cast("double").alias("n1"),
        (F.sum("_t") - F.sum("_t1")).cast("double").alias("n2"),
        F.sum(F.col("_t1") * (F.col("_t_before") + (F.col("_t") + 1) / 2.0)).alias("r1"),
        F.sum(F.pow(F.col("_t").cast("double"), 3) - F.col("_t")).alias("ties"))
    n1, n2 = F.col("n1"), F.col("n2")
    big_n = n1 + n2
    u = F.col("r1") - n1 * (n1 + 1) / 2
    var = n1 * n2 / 12.0 * ((big_n + 1) - F.col("ties") / (big_n * (big_n - 1)))
    mean = n1 * n2 / 2.0
    if alternative == "greater":
        p = normal_sf((u - mean - 0.5) / F.sqrt(var))
    elif alternative == "less":
        p = normal_sf((mean - u - 0.5) / F.sqrt(var))
    elif alternative == "two-sided":
        p = F.least(F.lit(1.0), 2 * normal_sf((F.abs(u - mean) - 0.5) / F.sqrt(var)))
    else:
        raise ValueError(alternative)
    ok = (n1 > 0) & (n2 > 0) & (var > 0)
    return stats.select(*by, n1.cast("bigint").alias("n1"), n2.cast("bigint").alias("n2"),
                        F.when(n1 > 0, u).alias("u"), F.when(ok, p).alias("p_value"))
