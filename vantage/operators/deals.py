"""Startup investment analysis: key checks, company/round split, funding reports,
outliers and acquisition prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vantage.functions.bands import closed_ranges
from vantage.functions.text import iso_date, strip_text
from vantage.operators.quantiles import linear_quantiles

# Company size bands by number of staff, closed ranges.
SIZE_BANDS = [(1, 1, "1"), (2, 2, "2"), (3, 10, "3-10"), (11, None, "11+")]


def merge_entities(rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One row per non-null ``key``: every column is the largest non-null value over the key's rows.

    Repeated rows and row order don't matter, and each task sends one row per
    key, so an entity with very many rows is no burden.
    """
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(*[F.max(c).alias(c) for c in columns])


def unreadable_dates(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Texts that are no ``yyyy-mm-dd`` date, with the number of rows that hold them, per column."""
    texts = rows.select(*columns).unpivot([], list(columns), "column_name", "text")
    return (texts.where((strip_text("text") != "") & iso_date("text").isNull())
            .groupBy("column_name", "text").agg(F.count("*").alias("rows")))


def yearly_median_volume(rounds: DataFrame, day: str, amount: str, min_count: int = 51) -> DataFrame:
    """Median round size and number of rounds with an amount per year, for years with at least ``min_count``."""
    dated = rounds.where(F.col(day).isNotNull()).withColumn("year", F.year(day))
    counts = dated.groupBy("year").agg(F.count(amount).alias("rounds"))
    medians = linear_quantiles(dated, amount, [0.5], ["year"], ["median_amount"])
    return counts.join(medians, "year", "left").select("year", "median_amount", "rounds") \
        .where(F.col("rounds") >= min_count)


def completeness_by_size(people: DataFrame, education: DataFrame, entity: str, member: str,
                         edu_member: str, bands: Sequence[tuple[int, int | None, str]] = SIZE_BANDS) -> DataFrame:
    """Mean per-company share of staff without an education record, by company size band.

    Every band has a row; one without companies has a count of 0 and a null mean.

    People are reduced to one row each before counting, so several education
    records of one person do not inflate the headcount.
    """
    educated = education.select(F.col(edu_member).alias(member)).distinct().withColumn("_edu", F.lit(1))
    staff = (people.where(F.col(entity).isNotNull()).select(entity, member).distinct()
             .join(educated, member, "left"))
    per_company = staff.groupBy(entity).agg(F.count("*").alias("staff"),
                                            F.avg(F.col("_edu").isNull().cast("int")).alias("no_education_share"))
    banded = per_company.withColumn("size_band", closed_ranges(F.col("staff"), bands))
    found = banded.groupBy("size_band").agg(F.count("*").alias("companies"),
                                            F.avg("no_education_share").alias("mean_no_education_share"))
    labels = people.sparkSession.range(1).select(F.explode(F.array(*[F.lit(b[2]) for b in bands])).alias("size_band"))
    return labels.join(found, "size_band", "left").select(
        "size_band", F.coalesce("companies", F.lit(0)).alias("companies"), "mean_no_education_share")


def token_price_deals(acquisitions: DataFrame, companies: DataFrame, price: str = "price_amount",
                      funding: str = "funding_total", prices: Sequence[float] = (0, 1)) -> DataFrame:
    """Acquisitions at a token price (0 or 1) of companies that had raised money."""
    funded = companies.where(F.col(funding) > 0).select(F.col("company_id").alias("acquired_company_id"), funding)
    return acquisitions.where(F.col(price).isin(list(prices))).join(funded, "acquired_company_id")


def upper_outliers(rows: DataFrame, value: str) -> DataFrame:
    """Rows above the upper interquartile fence of ``value``, with the fence."""
    q = linear_quantiles(rows, value, [0.25, 0.75], (), ["q1", "q3"])
    upper = q.select(F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).scalar()
    return rows.withColumn("upper_fence", upper).where(F.col(value) > F.col("upper_fence"))


def category_price_spread(df: DataFrame, category: str, price: str, k: int = 7) -> DataFrame:
    """Per category: deals, median, quartiles and IQR; the top ``k`` by median, then by IQR."""
    rows = df.where(F.col(category).isNotNull())
    q = linear_quantiles(rows, price, [0.25, 0.5, 0.75], [category], ["q1", "median", "q3"])
    counts = rows.groupBy(category).agg(F.count("*").alias("deals"))
    spread = q.join(counts, category).withColumn("iqr", F.col("q3") - F.col("q1"))
    order = [F.col("median").desc_nulls_last(), F.col("iqr").desc_nulls_last(), F.col(category).asc()]
    top = spread.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *spread.columns)


def status_summary(companies: DataFrame, status: str, value: str) -> DataFrame:
    """Count, mean, median and maximum of ``value`` per status."""
    return companies.groupBy(status).agg(F.count("*").alias("companies"), F.avg(value).alias("mean"),
                                         F.median(value).alias("median"), F.max(value).alias("max"))
