"""Distribution tails and test statistics as column expressions.

Spark has no ``erf`` or incomplete beta function, but it ships Apache Commons
Math; ``try_reflect`` calls its special functions inside the JVM.  These are
applied to aggregated rows only (one per arm or comparison), never per fact
row.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

# Commons Math classes holding the error function and the regularised beta.
_ERF = "org.apache.commons.math3.special.Erf"
_BETA = "org.apache.commons.math3.special.Beta"


def _reflect(cls: str, method: str, *args: Column) -> Column:
    """Call a static double-valued JVM method; null when the call fails."""
    return F.call_function("try_reflect", F.lit(cls), F.lit(method),
                           *[a.cast("double") for a in args]).cast("double")


def normal_cdf(z: Column) -> Column:
    """Standard normal probability below ``z``: ``erfc(-z / sqrt 2) / 2``."""
    return F.when(z.isNotNull(), _reflect(_ERF, "erfc", -z / F.lit(math.sqrt(2.0))) / 2)


def normal_sf(z: Column) -> Column:
    """Standard normal probability above ``z``."""
    return F.when(z.isNotNull(), _reflect(_ERF, "erfc", z / F.lit(math.sqrt(2.0))) / 2)


def t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided Student t p-value: ``I(df / (df + t^2); df/2, 1/2)``."""
    x = df / (df + t * t)
    return F.when(t.isNotNull() & df.isNotNull() & (df > 0),
                  _reflect(_BETA, "regularizedBeta", x, df / 2, F.lit(0.5)))


def t_one_sided_p(t: Column, df: Column, alternative: str = "greater") -> Column:
    """One-sided t p-value for ``greater`` or ``less``."""
    half = t_two_sided_p(t, df) / 2
    if alternative == "greater":
        return F.when(t > 0, half).otherwise(1 - half)
    if alternative == "less":
        return F.when(t < 0, half).otherwise(1 - half)
    raise ValueError(alternative)


def normal_quantile(p: float) -> float:
    """Standard normal quantile of a constant probability."""
    return NormalDist().inv_cdf(p)


def welch(mean1: Column, var1: Column, n1: Column, mean2: Column, var2: Column, n2: Column):
    """Welch t statistic and Welch-Satterthwaite degrees of freedom.

    Both are null when an arm has fewer than two values or the variance sum
    is zero.
    """
    a = var1 / n1
    b = var2 / n2
    ok = (n1 >= 2) & (n2 >= 2) & ((a + b) > 0)
    t = F.when(ok, (mean1 - mean2) / F.sqrt(a + b))
    df = F.when(ok, (a + b) * (a + b) / (a * a / (n1 - 1) + b * b / (n2 - 1)))
    return t, df


def pooled_z(success1: Column, n1: Column, success2: Column, n2: Column) -> Column:
    """Pooled two-proportion z for sample 1 minus sample 2.

    Null when an arm is empty or the pooled rate is 0 or 1.
    """
    p = F.try_divide(success1 + success2, n1 + n2)
    rate1 = F.try_divide(success1, n1)
    rate2 = F.try_divide(success2, n2)
    ok = (n1 > 0) & (n2 > 0) & (p > 0) & (p < 1)
    return F.when(ok, (rate1 - rate2) / F.sqrt(p * (1 - p) * (F.lit(1.0) / n1 + F.lit(1.0) / n2)))
