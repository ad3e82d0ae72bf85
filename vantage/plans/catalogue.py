"""Video-game catalogue preparation.

Takes a raw catalogue read with its original headers (``Name``, ``Platform``,
``Year of Release``, ``Genre``, ``NA sales``, ``EU sales``, ``JP sales``,
``Other sales``, ``Critic Score``, ``User Score``, ``Rating``) where sales and
scores may be text, and produces the cleaned table with score bands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.functions.text import normalize_text, snake_case_columns, strip_text
from vantage.operators.cleaning import impute_group_mean
from vantage.sources.tables import read_table

# Rating outside the ESRB scale, replaced by the missing-rating marker.
RATING_REPLACEMENTS = {"K-A": "Unknown"}
MISSING_SCORE = -1.0
MISSING_RATING = "Unknown"
CATALOGUE_COLUMNS = ["name", "platform", "year_of_release", "genre", "na_sales", "eu_sales", "jp_sales",
                     "other_sales", "critic_score", "user_score", "rating", "user_score_group", "critic_score_group"]


def score_band(score: F.Column, high: float, medium: float, top: float) -> F.Column:
    """high for [high, top], medium for [medium, high), low for [0, medium), else unknown."""
    return (F.when(score.between(high, top), "high").when((score >= medium) & (score < high), "medium")
            .when((score >= 0) & (score < medium), "low").otherwise("unknown"))


def prepare_catalogue(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean a raw catalogue of all years; return (cleaned rows, rows kept after each step)."""
    df = snake_case_columns(raw)
    df = df.select(
        strip_text("name").alias("name"), strip_text("platform").alias("platform"),
        F.col("year_of_release").try_cast("double").alias("year_of_release"),
        normalize_text("genre").alias("genre"),
        *[F.col(c).try_cast("double").alias(c) for c in ("na_sales", "eu_sales", "jp_sales", "other_sales",
                                                            "critic_score", "user_score")],
        strip_text("rating").alias("rating"))
    df = df.replace(RATING_REPLACEMENTS, subset=["rating"])
    named = df.dropna(subset=["name", "genre"])
    for col in ("eu_sales", "jp_sales"):
        named = impute_group_mean(named, col, ["platform", "year_of_release"], f"_{col}") \
            .drop(col).withColumnRenamed(f"_{col}", col)
    filled = named.fillna({"user_score": MISSING_SCORE, "critic_score": MISSING_SCORE, "rating": MISSING_RATING})
    dated = (filled.dropna(subset=["year_of_release"])
             .withColumn("year_of_release", F.col("year_of_release").cast("int"))
             .withColumn("critic_score", F.col("critic_score").cast("int"))
             .withColumn("name", F.lower("name")))
    unique = dated.dropDuplicates()
    banded = (unique.withColumn("user_score_group", score_band(F.col("user_score"), 8, 3, 10))
              .withColumn("critic_score_group", score_band(F.col("critic_score"), 80, 30, 100))
              .select(*CATALOGUE_COLUMNS))
    counts = [("input", raw), ("named", named), ("dated", dated), ("deduplicated", unique)]
    audit = counts[0][1].select(F.count("*").alias("input"))
    for name, frame in counts[1:]:
        audit = audit.withColumn(name, frame.select(F.count("*")).scalar())
    steps = ", ".join(f"{i + 1}, '{n}', `{n}`" for i, (n, _) in enumerate(counts))
    audit = audit.selectExpr(f"stack({len(counts)}, {steps}) as (step_order, step, rows_after)")
    return banded, audit


def released_between(cleaned: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """The cleaned catalogue's games of some years, for reports on one period."""
    return cleaned.where(F.col("year_of_release").between(first_year, last_year))


def catalogue_preparation(spark: SparkSession, raw: DataFrame, out_path: str) -> DataFrame:
    """Clean ``raw``, write the table to ``out_path`` and return the stored rows."""
    cleaned, _ = prepare_catalogue(raw)
    cleaned.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def game_platform_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """The seven platforms with most games of 2000 to 2013, and how many of these were rated, and rated highly."""
    cleaned, _ = prepare_catalogue(read_table(spark, root, "game_catalogue"))
    counts = [F.count("*").alias("games")]
    for who in ("user", "critic"):
        band = F.col(f"{who}_score_group")
        counts += [F.count_if(band == "high").alias(f"high_{who}"), F.count_if(band != "unknown").alias(f"rated_{who}")]
    return released_between(cleaned, 2000, 2013).groupBy("platform").agg(*counts).orderBy(F.desc("games"), "platform").limit(7)
