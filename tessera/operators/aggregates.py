"""Aggregates: correlation, segment rates, pivots, lifespans and global ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.scalar import safe_div


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson r over complete pairs; null when there are fewer than two pairs or a side is
    constant (plain ``corr`` would raise or return NaN there)."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    x, y = x.cast("double"), y.cast("double")
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    ok = (F.regr_count(y, x) >= 2) & (sxx > 0) & (syy > 0)
    return F.when(ok, sxy / F.sqrt(sxx * syy))


def complete_pairs(x: Column | str, y: Column | str) -> Column:
    """Rows where both sides are non-null."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    return F.regr_count(y.cast("double"), x.cast("double"))


def corr_with(df: DataFrame, target: str, features: Sequence[str], label: str = "feature") -> DataFrame:
    """Pearson r of ``target`` with each feature (pairs dropped per feature), one scan."""
    aggs = []
    for i, f in enumerate(features):
        aggs += [complete_pairs(target, f).alias(f"_p{i}"), pearson(target, f).alias(f"_r{i}")]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{f}', _p{i}, _r{i}" for i, f in enumerate(features))
    return wide.selectExpr(f"stack({len(features)}, {pairs}) as ({label}, pairs, r)")


def rate_by_segment(df: DataFrame, dimensions: Sequence[str], flag: str) -> DataFrame:
    """For each dimension and each of its non-null values: rows, the flag's sum and its mean.

    The dimensions are stacked into ``(dimension, value)`` so one aggregation (one shuffle)
    serves them all."""
    pairs = ", ".join(f"'{d}', cast(`{d}` as string)" for d in dimensions)
    stacked = df.selectExpr(f"stack({len(dimensions)}, {pairs}) as (dimension, value)", f"`{flag}` as _flag")
    return (stacked.where(F.col("value").isNotNull()).groupBy("dimension", "value")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("_flag").cast("bigint").alias("hits"))
            .withColumn("rate", safe_div("hits", "rows")))


def pivot_wide(df: DataFrame, index: Sequence[str], column: str, values: Sequence, measure: str,
               prefix: str = "") -> DataFrame:
    """Sum of ``measure`` per index row and listed column value; absent cells are null.  The
    values are given, so Spark does not need an extra pass to discover them."""
    out = df.groupBy(*index).pivot(column, list(values)).agg(F.sum(measure))
    return out.select(*index, *[F.col(f"`{v}`").alias(f"{prefix}{v}") for v in values])


def entity_lifespan(df: DataFrame, entity: str, period: str) -> DataFrame:
    """First and last period with rows per entity, the inclusive span, and the mean span over
    all entities (a one-row aggregate attached as a scalar subquery)."""
    spans = (df.where(F.col(period).isNotNull()).groupBy(entity)
             .agg(F.min(period).alias("first"), F.max(period).alias("last"))
             .withColumn("span", F.col("last") - F.col("first") + 1))
    return spans.withColumn("mean_span", spans.agg(F.avg("span")).scalar())


def global_positions(df: DataFrame, order: Sequence[Column], position: str = "position") -> DataFrame:
    """1-based position of every row under a total order, without a single-partition window.

    The rows are range-partitioned and sorted by ``order`` (a distributed sort); each row's
    position is its partition's offset plus its index inside the partition.  The offsets come
    from the per-partition counts -- one row per partition.  The sorted, tagged rows are
    checkpointed first so that both uses see the same partitioning.
    """
    tagged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    out = tagged.join(F.broadcast(offsets), "_pid")
    return out.withColumn(position, (F.col("_off") + local + 1).cast("int")).drop("_pid", "_mid", "_off")


def competition_rank(df: DataFrame, score: str, descending: bool = True, tie_breaker: str | None = None,
                     rank: str = "rank") -> DataFrame:
    """Competition ranking (1, 2, 2, 4): one plus the number of rows with a strictly better
    score.  Computed from the score's value counts, so only the distinct scores are ordered
    in one place -- a join on the score brings the rank back to every row."""
    counts = df.groupBy(score).agg(F.count(F.lit(1)).alias("_n"))
    order = F.col(score).desc_nulls_last() if descending else F.col(score).asc_nulls_last()
    better = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(score, (F.coalesce(F.sum("_n").over(better), F.lit(0)) + 1).cast("int").alias(rank))
    return df.join(ranks, on=df[score].eqNullSafe(ranks[score]), how="left").drop(ranks[score])
