"""Plain-Python reference statistics used to check the Spark implementations."""

from __future__ import annotations

import math

import pandas as pd


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny, eps = 1e-300, 1e-15
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1) / (a + b + 2):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1 - x) / b


def welch(a: list[float], b: list[float]):
    """(t, df, two-sided p) or Nones when undefined."""
    if len(a) < 2 or len(b) < 2:
        return None, None, None
    sa, sb = pd.Series(a, dtype=float), pd.Series(b, dtype=float)
    va, vb = sa.var(ddof=1), sb.var(ddof=1)
    if va == 0 and vb == 0:
        return None, None, None
    qa, qb = va / len(a), vb / len(b)
    t = (sa.mean() - sb.mean()) / math.sqrt(qa + qb)
    df = (qa + qb) ** 2 / (qa ** 2 / (len(a) - 1) + qb ** 2 / (len(b) - 1))
    return t, df, betainc(df / 2, 0.5, df / (df + t * t))


def mann_whitney(a: list[float], b: list[float]):
    """(U_a, two-sided p) with tie and continuity corrections, from pandas average ranks."""
    na, nb = len(a), len(b)
    if na == 0 or nb == 0:
        return None, None
    allv = pd.Series(list(a) + list(b), dtype=float)
    ranks = allv.rank(method="average")
    u_a = ranks[:na].sum() - na * (na + 1) / 2
    n = na + nb
    ties = allv.value_counts()
    tie = float(((ties.astype(float) ** 3) - ties.astype(float)).sum())
    var = na * nb / 12.0 * (n + 1 - tie / (n * (n - 1)))
    if var <= 0:
        return u_a, None
    z = (abs(u_a - na * nb / 2) - 0.5) / math.sqrt(var)
    return u_a, min(1.0, math.erfc(z / math.sqrt(2)))
