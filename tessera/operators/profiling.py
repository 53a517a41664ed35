"""Profiling: missing values, duplicates, value domains, summaries, histograms, 2-D densities."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.scalar import safe_div
from tessera.operators.keys import GLOBAL_KEY, join_on, with_global_key
from tessera.operators.ranking import group_quantiles


def _is_missing(df: DataFrame, c: str) -> Column:
    col = F.col(f"`{c}`")
    dtype = dict(df.dtypes)[c]
    if dtype in ("double", "float"):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``column``, ``nulls`` (NaN counts as null), ``non_null`` and ``rows``,
    from a single scan."""
    cols = list(cols or df.columns)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(_is_missing(df, c)).alias(f"_n{i}") for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
    long = wide.selectExpr("_rows", f"stack({len(cols)}, {pairs}) as (column, nulls)")
    return long.select("column", "nulls", (F.col("_rows") - F.col("nulls")).alias("non_null"),
                       F.col("_rows").alias("rows"))


def null_share(df: DataFrame, cols: Sequence[str] | None = None, only_gaps: bool = True) -> DataFrame:
    """Percent missing per column, ascending; by default only columns that have gaps."""
    out = null_counts(df, cols).withColumn("null_pct", 100 * safe_div("nulls", "rows"))
    if only_gaps:
        out = out.where(F.col("nulls") > 0)
    return out


def null_impact(df: DataFrame, col: str, measures: Sequence[str]) -> DataFrame:
    """Per measure: its sum over rows where ``col`` is null, its total, and their ratio."""
    aggs = []
    for i, m in enumerate(measures):
        aggs += [F.coalesce(F.sum(F.when(F.col(col).isNull(), F.col(m))), F.lit(0.0)).alias(f"_m{i}"),
                 F.coalesce(F.sum(F.col(m)), F.lit(0.0)).alias(f"_t{i}")]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{m}', _m{i}, _t{i}" for i, m in enumerate(measures))
    long = wide.selectExpr(f"stack({len(measures)}, {pairs}) as (measure, missing_sum, total)")
    return long.withColumn("share", safe_div("missing_sum", "total"))


def duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row whose key tuple occurs more than once."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n")
    return join_on(df, counts, keys, how="left_semi")


def value_counts(df: DataFrame, col: str, share: bool = True) -> DataFrame:
    """Frequencies of a column's non-null values with their share and a dense order
    (``rank`` 1 = most frequent, ties by the value ascending)."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    w_all = Window.partitionBy()
    out = counts
    if share:
        out = out.withColumn("share", safe_div(F.col("rows"), F.sum("rows").over(w_all)))
    return out.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("rows"), F.asc(col))))


def describe(df: DataFrame, value: str, by: Sequence[str] = (),
             quantiles: Mapping[str, float] | None = None) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of ``value`` per group."""
    by = list(by)
    qs = dict(quantiles or {"q1": 0.25, "median": 0.5, "q3": 0.75})
    v = F.col(value).cast("double")
    aggs = [F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
            F.min(v).alias("min"), F.max(v).alias("max")]
    base = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    q = group_quantiles(df, by, value, qs)
    if not by:
        base, q = with_global_key(base), with_global_key(q)
        out = join_on(base, q, [GLOBAL_KEY], how="left", broadcast_right=True).drop(GLOBAL_KEY)
    else:
        out = join_on(base, q, by, how="left")
    return out.select(*by, "n", "mean", "std", "min", *qs.keys(), "max")


def _bin_index(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    return F.least(F.floor((x - lo) * F.lit(bins) / (hi - lo)), F.lit(bins - 1)).cast("int")


def histogram(df: DataFrame, value: str, bins: int = 10, by: Sequence[str] = (),
              count_alias: str = "count") -> DataFrame:
    """Equal-width histogram per group, each group with its own edges.

    ``lo``/``hi`` are the group's min and max (widened by 0.5 each side when equal); bin ``b``
    holds ``floor((x - lo) * bins / (hi - lo)) = b`` with the maximum in the last bin.  Every
    bin appears, empty ones with count 0, so the counts add up to the non-null values.
    """
    by = list(by)
    glob = not by
    if glob:
        df, by = with_global_key(df), [GLOBAL_KEY]
    v = F.col(value).cast("double")
    rows = df.where(v.isNotNull()).select(*by, v.alias("_x"))
    edges = rows.groupBy(*by).agg(F.min("_x").alias("_lo0"), F.max("_x").alias("_hi0"))
    same = F.col("_lo0") == F.col("_hi0")
    edges = edges.select(*by, F.when(same, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
                         F.when(same, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"))
    tagged = join_on(rows, edges, by, broadcast_right=glob)
    counts = (tagged.groupBy(*by, _bin_index(F.col("_x"), F.col("_lo"), F.col("_hi"), bins).alias("bin"))
              .agg(F.count(F.lit(1)).alias(count_alias)))
    width = (F.col("_hi") - F.col("_lo")) / bins
    grid = edges.select(*by, "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    grid = grid.select(*by, "bin", (F.col("_lo") + F.col("bin") * width).alias("bin_lo"),
                       (F.col("_lo") + (F.col("bin") + 1) * width).alias("bin_hi"))
    out = join_on(grid, counts, by + ["bin"], how="left")
    out = out.select(*by, "bin", "bin_lo", "bin_hi", F.coalesce(F.col(count_alias), F.lit(0)).alias(count_alias))
    return out.drop(GLOBAL_KEY) if glob else out


def pair_density(df: DataFrame, pairs: Sequence[tuple[str, str]], bins: int = 20,
                 count_alias: str = "count") -> DataFrame:
    """Counts on a ``bins`` x ``bins`` grid for each column pair (complete pairs only), one row per
    non-empty cell.  Each axis uses its own min/max over the pair's complete rows."""
    stacked = None
    for x, y in pairs:
        part = (df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
                .select(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(x).cast("double").alias("_xv"),
                        F.col(y).cast("double").alias("_yv")))
        stacked = part if stacked is None else stacked.unionByName(part)
    edges = stacked.groupBy("x", "y").agg(F.min("_xv").alias("_xl"), F.max("_xv").alias("_xh"),
                                          F.min("_yv").alias("_yl"), F.max("_yv").alias("_yh"))
    for a in ("x", "y"):
        same = F.col(f"_{a}l") == F.col(f"_{a}h")
        edges = (edges.withColumn(f"_{a}l", F.when(same, F.col(f"_{a}l") - 0.5).otherwise(F.col(f"_{a}l")))
                 .withColumn(f"_{a}h", F.when(same, F.col(f"_{a}h") + 0.5).otherwise(F.col(f"_{a}h"))))
    # One row per pair: a bounded lookup, broadcast by construction.
    tagged = stacked.join(F.broadcast(edges), ["x", "y"])
    cells = tagged.select("x", "y", _bin_index(F.col("_xv"), F.col("_xl"), F.col("_xh"), bins).alias("x_bin"),
                          _bin_index(F.col("_yv"), F.col("_yl"), F.col("_yh"), bins).alias("y_bin"))
    return cells.groupBy("x", "y", "x_bin", "y_bin").agg(F.count(F.lit(1)).alias(count_alias))


def box_stats(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Box-plot numbers per group: exact quartiles, IQR, whiskers at the most extreme values
    within 1.5 IQR of the box, and the count of values outside the whiskers."""
    by = list(by)
    glob = not by
    if glob:
        df, by = with_global_key(df), [GLOBAL_KEY]
    rows = df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("_v"))
    q = group_quantiles(rows, by, "_v", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    tagged = join_on(rows, q, by, broadcast_right=glob)
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    # The whiskers are the outermost values within the fences, so what lies beyond one lies beyond the other.
    res = tagged.groupBy(*by, "q1", "median", "q3", "iqr").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.when(F.col("_v") >= lo_fence, F.col("_v"))).alias("whisker_lo"),
        F.max(F.when(F.col("_v") <= hi_fence, F.col("_v"))).alias("whisker_hi"),
        F.count_if((F.col("_v") < lo_fence) | (F.col("_v") > hi_fence)).alias("outliers"))
    res = res.select(*by, "n", "q1", "median", "q3", "iqr", "whisker_lo", "whisker_hi", "outliers")
    return res.drop(GLOBAL_KEY) if glob else res
