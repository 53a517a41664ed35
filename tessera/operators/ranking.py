"""Exact order statistics without gathering a group into one task.

Exact medians and rank sums need each group's values in order; a group holding a third of the data
must not be sorted in one task for that.  The rows are reduced to distinct values with their counts,
these are dealt to ranges of about ``RANGE_VALUES`` values, and the ranges' totals say how much lies
below each.  The number of ranges grows with the data, a value that very many rows share is one
entry, and every size takes the same path.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.keys import GLOBAL_KEY, join_on, with_global_key
from tessera.session import ensure_checkpoint_dir

RANGE_VALUES = 100_000
#: Steps of a histogram that is refined; each pass sends at most so many rows per quantile to the driver.
BINS = 2048


def _ranged(distinct: DataFrame, by: list[str], value: str) -> DataFrame:
    """Add ``_range``: the place of the row's range in the order of (by, value).

    The values are kept in the shared folder before they are dealt, so that nothing upstream runs
    twice, and after it, so that all uses see the same ranges.
    """
    ensure_checkpoint_dir(distinct.sparkSession)
    distinct = distinct.checkpoint()
    ranges = 1 + distinct.count() // RANGE_VALUES
    return distinct.repartitionByRange(ranges, *by, value).withColumn("_range", F.spark_partition_id()).checkpoint()


def weights_below(df: DataFrame, by: Sequence[str], value: str, weights: Sequence[str]) -> DataFrame:
    """Per distinct ``(by, value)``: each weight summed, and ``<weight>_below``, the weight of
    the group's strictly smaller values.  Null values are dropped; null group keys form a group.
    """
    by = list(by)
    glob = not by
    if glob:
        df, by = with_global_key(df), [GLOBAL_KEY]
    distinct = (df.where(F.col(value).isNotNull())
                .groupBy(*by, value).agg(*[F.sum(w).alias(w) for w in weights]))
    tagged = _ranged(distinct, by, value)
    totals = tagged.groupBy(*by, "_range").agg(*[F.sum(w).alias(f"_total_{w}") for w in weights])
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_range", *[F.coalesce(F.sum(f"_total_{w}").over(before), F.lit(0)).alias(f"_off_{w}")
                                             for w in weights])
    within = Window.partitionBy(*by, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = tagged.select(*by, value, "_range", *weights,
                           *[F.coalesce(F.sum(w).over(within), F.lit(0)).alias(f"_in_{w}") for w in weights])
    out = join_on(ranked, offsets, by + ["_range"])
    out = out.select(*by, value, *weights, *[(F.col(f"_in_{w}") + F.col(f"_off_{w}")).alias(f"{w}_below")
                                              for w in weights])
    return out.drop(GLOBAL_KEY) if glob else out


def group_quantiles(df: DataFrame, by: Sequence[str], value: str, probs: Mapping[str, float],
                    count_alias: str | None = None) -> DataFrame:
    """Exact quantiles per group, linearly interpolated between order statistics at position
    ``p * (n - 1)`` (the textbook / numpy ``linear`` method).  Returns one row per group that
    has at least one non-null value, with a column per entry of ``probs``.
    """
    by = list(by)
    glob = not by
    if glob:
        df, by = with_global_key(df), [GLOBAL_KEY]
    ranked = weights_below(df.select(*by, value, F.lit(1).alias("_c")), by, value, ["_c"])
    sizes = ranked.groupBy(*by).agg(F.max(F.col("_c_below") + F.col("_c")).alias("_n"))

    def at(rank: Column) -> Column:
        """The value of that rank: the largest one with no more than ``rank`` rows below it."""
        return F.max(F.when(F.col("_c_below") <= rank, F.col(value).cast("double")))

    aggs = []
    for i, p in enumerate(probs.values()):
        position = F.lit(float(p)) * (F.col("_n") - 1)
        aggs += [at(F.floor(position)).alias(f"_lo{i}"), at(F.ceil(position)).alias(f"_hi{i}")]
    found = join_on(ranked, sizes, by).groupBy(*by, "_n").agg(*aggs)
    columns = []
    for i, (alias, p) in enumerate(probs.items()):
        position = F.lit(float(p)) * (F.col("_n") - 1)
        low, high = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        columns.append((low + (high - low) * (position - F.floor(position))).alias(alias))
    if count_alias:
        columns.append(F.col("_n").cast("bigint").alias(count_alias))
    return found.select(*([] if glob else by), *columns)


def exact_quantile_values(df: DataFrame, values: Mapping[str, Column], prob: float = 0.5) -> dict[str, float | None]:
    """An exact interpolated quantile of each expression over its non-null values, as Python numbers
    -- for values that feed back into a plan as literals (fills, limits).

    All are found together by refining a histogram: each pass counts the values in ``BINS`` equal
    steps between two known ones and goes on inside the step that holds the wanted rank, until that
    is a single value.  A pass shuffles one row per step and partition, whatever the number of
    distinct values; two to four passes do for most data.
    """
    table = df.select(*[v.cast("double").alias(f"_{i}") for i, v in enumerate(values.values())])
    edges = table.agg(*[F.struct(F.count(c).alias("rows"), F.min(c).alias("low"), F.max(c).alias("high"), (F.min(c) == F.max(c)).alias("found")).alias(c)
                        for c in table.columns]).first()
    # (column, rank) -> the values between which it lies, and its rank among those
    places = {(c, rank): (edges[c], rank) for c in table.columns if edges[c]["rows"]
              for rank in (math.floor(prob * (edges[c]["rows"] - 1)), math.ceil(prob * (edges[c]["rows"] - 1)))}
    while wide := sorted({(c, step["low"], step["high"]) for (c, _), (step, _) in places.items() if not step["found"]}):
        cells = F.array(*[F.struct(F.lit(i).alias("search"), F.when(F.col(c).between(low, high), _bin(F.col(c), low, high)).alias("bin"), F.col(c).alias("value"))
                          for i, (c, low, high) in enumerate(wide)])
        steps = (table.select(F.inline(cells)).where("bin is not null").groupBy("search", "bin")
                 .agg(F.count(F.lit(1)).alias("rows"), F.min("value").alias("low"), F.max("value").alias("high"), (F.min("value") == F.max("value")).alias("found"))
                 .collect())
        steps.sort(key=lambda step: (step["search"], step["bin"]))
        for (c, rank), (step, left) in places.items():
            if not step["found"]:
                search = wide.index((c, step["low"], step["high"]))
                for inner in (s for s in steps if s["search"] == search):
                    if left < inner["rows"]:
                        places[c, rank] = (inner, left)
                        break
                    left -= inner["rows"]
    out = {}
    for alias, c in zip(values, table.columns):
        position = prob * (edges[c]["rows"] - 1)
        low, high = (places[c, rank][0]["low"] if edges[c]["rows"] else None for rank in (math.floor(position), math.ceil(position)))
        out[alias] = low if low is None or low == high else low + (high - low) * (position - math.floor(position))
    return out


def _bin(value: Column, low: float, high: float) -> Column:
    """The step of a value between two others, which have steps of their own, so that each pass narrows the search."""
    scale = BINS / ((high / 2 - low / 2) or 1.0)
    inner = F.floor(F.least(F.lit(float(BINS)), (value / 2 - F.lit(low / 2)) * F.lit(scale)))
    return F.when(value == low, -1).when(value == high, BINS + 1).otherwise(inner)
