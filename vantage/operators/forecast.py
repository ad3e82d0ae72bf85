"""Estimating how likely an outcome is from a row's other attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.session import materialize

#: Weight of each made-up row that steadies the fit, against 1 for a real row.
STEADY = 0.1


def outcome_probability(rows: DataFrame, key: str, outcome: str, features: Sequence[str], folds: int = 5) -> DataFrame:
    """The estimated probability that the boolean ``outcome`` holds, per row: ``key, score``.

    ``key`` is unique, a null ``outcome`` counts as false and the numeric
    ``features`` have no nulls.  Rows are dealt into ``folds`` by a hash of
    their key, and each fold is scored by a logistic regression fitted on the
    others.  A row's own outcome therefore never enters its score.

    Features should take few values, such as flags and bands: rows that agree
    in all of them are counted together, so the fits read a table whose size
    doesn't grow with the number of rows.  Two lightly weighted rows per
    feature, one with each outcome, keep every fit defined, also on tables
    with no rows or a single outcome.
    """
    rows = materialize(rows.select(key, F.coalesce(outcome, F.lit(False)).cast("double").alias("label"),
                                   F.pmod(F.xxhash64(key), F.lit(folds)).cast("int").alias("fold"),
                                   *[F.col(c).cast("double").alias(c) for c in features]), "outcomes")
    cells = materialize(rows.groupBy("fold", *features).agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight")),
                        "outcome_cells")
    steady = [(-1, *[float(c == one) for c in features], label, STEADY) for one in (None, *features) for label in (0.0, 1.0)]
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        cells.union(rows.sparkSession.createDataFrame(steady, cells.schema)).coalesce(1)).cache()
    regression = GeneralizedLinearRegression(family="binomial", weightCol="weight", maxIter=50, tol=1e-10)
    models = [regression.fit(vectors.where(F.col("fold") != fold)) for fold in range(folds)]
    vectors.unpersist()

    def of_fold(values: list[float]):
        return F.array(*[F.lit(float(v)) for v in values])[F.col("fold")]

    odds = sum([of_fold([m.coefficients[i] for m in models]) * F.col(c) for i, c in enumerate(features)],
               of_fold([m.intercept for m in models]))
    return rows.select(key, (1 / (1 + F.exp(-odds))).alias("score"))
