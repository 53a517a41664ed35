"""P-values as Column expressions.

Spark SQL has no distribution functions, but the Apache Commons Math classes ship with Spark
and ``reflect`` calls them.  These expressions are meant for aggregated rows (one per test),
never for per-row work.  Every call is guarded so that a null or degenerate input gives null
instead of an exception.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _call(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(F.lit(cls), F.lit(method), *args).cast("double")


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of Student's t: the regularised incomplete beta I_x(df/2, 1/2) at
    x = df / (df + t^2)."""
    t = t.cast("double")
    df = df.cast("double")
    ok = t.isNotNull() & df.isNotNull() & (df > 0) & ~F.isnan(t) & ~F.isnan(df)
    x = df / (df + t * t)
    return F.when(ok, _call("org.apache.commons.math3.special.Beta", "regularizedBeta",
                            x, df / F.lit(2.0), F.lit(0.5)))


def normal_two_sided_p(z: Column) -> Column:
    """Two-sided p-value of a standard normal statistic: erfc(|z| / sqrt 2), capped at 1."""
    z = z.cast("double")
    ok = z.isNotNull() & ~F.isnan(z)
    return F.when(ok, F.least(F.lit(1.0), _call("org.apache.commons.math3.special.Erf", "erfc",
                                                 F.abs(z) / F.sqrt(F.lit(2.0)))))


def chi2_upper_p(x: Column) -> Column:
    """Upper tail of the chi-square distribution with one degree of freedom: erfc(sqrt(x / 2))."""
    x = x.cast("double")
    ok = x.isNotNull() & (x >= 0)
    return F.when(ok, _call("org.apache.commons.math3.special.Erf", "erfc", F.sqrt(x / F.lit(2.0))))


def erfc_p(z: Column) -> Column:
    """``min(1, erfc(z / sqrt 2))`` for a statistic that is already centred and continuity
    corrected; a negative ``z`` (the statistic sits within the correction) gives 1."""
    z = z.cast("double")
    ok = z.isNotNull() & ~F.isnan(z)
    return F.when(ok, F.least(F.lit(1.0), _call("org.apache.commons.math3.special.Erf", "erfc",
                                                 z / F.sqrt(F.lit(2.0)))))
