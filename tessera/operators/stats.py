"""Statistical tests reduced to sufficient statistics.

Spark does the heavy part (counts, sums, variances, rank sums) as ordinary distributed
aggregates; the closed-form statistic and its p-value are then evaluated on one row per
comparison.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.pvalues import erfc_p, normal_two_sided_p, student_t_two_sided_p
from tessera.functions.scalar import safe_div
from tessera.operators.ranking import weights_below

WELCH_COLUMNS = ["n_a", "n_b", "mean_a", "mean_b", "t_stat", "df", "p_value", "reject"]


WELCH_STATS = ["n_a", "n_b", "mean_a", "mean_b", "_var_a", "_var_b"]


def welch_aggs(value: Column, is_a: Column, is_b: Column, prefix: str = "") -> list[Column]:
    """Per-arm count, mean and sample variance of ``value`` (named as in ``WELCH_STATS``, with an
    optional prefix so several comparisons fit in one aggregation); nulls are skipped."""
    va = F.when(is_a, value).cast("double")
    vb = F.when(is_b, value).cast("double")
    cols = [F.count(va), F.count(vb), F.avg(va), F.avg(vb), F.var_samp(va), F.var_samp(vb)]
    return [c.alias(prefix + name) for c, name in zip(cols, WELCH_STATS)]


def welch_from_aggs(stats: DataFrame, keys: Sequence[str], alpha: float = 0.05) -> DataFrame:
    """Welch's unequal-variance t-test from the columns of :func:`welch_aggs`.

    The statistic, degrees of freedom, p-value and verdict are null when an arm has fewer than
    two values or both variances are zero.
    """
    qa = F.col("_var_a") / F.col("n_a")
    qb = F.col("_var_b") / F.col("n_b")
    valid = ((F.col("n_a") >= 2) & (F.col("n_b") >= 2)
             & ((F.col("_var_a") > 0) | (F.col("_var_b") > 0)))
    t = F.when(valid, (F.col("mean_a") - F.col("mean_b")) / F.sqrt(qa + qb))
    dof = F.when(valid, (qa + qb) * (qa + qb)
                 / (qa * qa / (F.col("n_a") - 1) + qb * qb / (F.col("n_b") - 1)))
    out = stats.select(*keys, "n_a", "n_b", "mean_a", "mean_b", t.alias("t_stat"), dof.alias("df"))
    out = out.withColumn("p_value", student_t_two_sided_p(F.col("t_stat"), F.col("df")))
    return out.withColumn("reject", F.col("p_value") < F.lit(alpha))


def welch_test(df: DataFrame, value: str, is_a: Column, is_b: Column, by: Sequence[str] = (),
               alpha: float = 0.05) -> DataFrame:
    """Two-sided Welch t-test of ``value`` between the rows matching ``is_a`` and ``is_b``,
    per group of ``by`` (one row overall when ``by`` is empty)."""
    by = list(by)
    aggs = welch_aggs(F.col(value), is_a, is_b)
    stats = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return welch_from_aggs(stats, by, alpha)


def welch_tests(df: DataFrame, value: str, comparisons: dict[str, tuple[Column, Column]],
                alpha: float = 0.05) -> DataFrame:
    """Several named Welch tests of one measure from a single scan: one output row per
    comparison, labelled in ``comparison``."""
    aggs = []
    for name, (is_a, is_b) in comparisons.items():
        aggs += welch_aggs(F.col(value), is_a, is_b, prefix=f"{name}__")
    wide = df.agg(*aggs)
    rows = None
    for name in comparisons:
        part = wide.select(F.lit(name).alias("comparison"),
                           *[F.col(f"{name}__{s}").alias(s) for s in WELCH_STATS])
        rows = part if rows is None else rows.unionByName(part)
    return welch_from_aggs(rows, ["comparison"], alpha)


def mann_whitney(df: DataFrame, value: str, arm: str, a: str, b: str, by: Sequence[str] = (),
                 weight: str | None = None, alpha: float = 0.05) -> DataFrame:
    """Two-sided Mann-Whitney U test with tie and continuity corrections (normal approximation).

    Each row is one observation of ``value`` in arm ``a`` or ``b``, or -- with ``weight`` --
    that many identical observations, so a sample with millions of zeros needs one row.
    Per distinct value the arms' weights ``wa``, ``wb`` and the B-weight strictly below it give
    ``U_a = sum(wa * (wb_below + wb / 2))``; ties enter through ``sum(c^3 - c)``.

    Output per group: ``n_a``, ``n_b``, ``mean_a``, ``mean_b``, ``u_a``, ``p_value``, ``reject``.
    An empty arm gives null statistics.
    """
    by = list(by)
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    rows = (df.where(F.col(value).isNotNull() & F.col(arm).isin(a, b))
            .select(*by, F.col(value).alias("_v"),
                    F.when(F.col(arm) == a, w).otherwise(0.0).alias("wa"),
                    F.when(F.col(arm) == b, w).otherwise(0.0).alias("wb")))
    ranked = weights_below(rows, by, "_v", ["wa", "wb"])
    c = F.col("wa") + F.col("wb")
    agg = [F.sum("wa").alias("n_a"), F.sum("wb").alias("n_b"),
           F.sum(F.col("wa") * (F.col("wb_below") + F.col("wb") / 2)).alias("u_a"),
           safe_div(F.sum(F.col("wa") * F.col("_v")), F.sum("wa")).alias("mean_a"),
           safe_div(F.sum(F.col("wb") * F.col("_v")), F.sum("wb")).alias("mean_b"),
           F.sum(c * c * c - c).alias("_ties")]
    stats = ranked.groupBy(*by).agg(*agg) if by else ranked.agg(*agg)
    n_a, n_b = F.col("n_a"), F.col("n_b")
    big_n = n_a + n_b
    var = n_a * n_b / 12.0 * (big_n + 1 - F.col("_ties") / (big_n * (big_n - 1)))
    valid = (n_a > 0) & (n_b > 0) & (big_n > 1)
    z = F.when(valid & (var > 0), (F.abs(F.col("u_a") - n_a * n_b / 2) - 0.5) / F.sqrt(var))
    out = stats.select(*by, n_a.cast("bigint").alias("n_a"), n_b.cast("bigint").alias("n_b"), "mean_a", "mean_b",
                       F.when(valid, F.col("u_a")).alias("u_a"), erfc_p(z).alias("p_value"))
    return out.withColumn("reject", F.col("p_value") < F.lit(alpha))


def two_proportion_z(x_success: Column, x_total: Column, y_success: Column, y_total: Column) -> tuple[Column, Column]:
    """Pooled two-proportion z statistic and its two-sided p-value; null on a zero standard error."""
    p_x = safe_div(x_success, x_total)
    p_y = safe_div(y_success, y_total)
    pooled = safe_div(x_success + y_success, x_total + y_total)
    se = F.sqrt(pooled * (1 - pooled) * (safe_div(F.lit(1.0), x_total) + safe_div(F.lit(1.0), y_total)))
    z = F.when(se > 0, (p_x - p_y) / se)
    return z, normal_two_sided_p(z)
