"""Joins, unions, sorts and limits with the semantics the analyses need."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Concatenate by column name, keeping repeats; a column missing in a frame becomes null."""
    frames = list(frames)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def order_keys(spec: Sequence[tuple[str, bool]]) -> list[Column]:
    """Sort keys from ``(column, ascending)`` pairs, nulls last either way."""
    return [F.col(c).asc_nulls_last() if asc else F.col(c).desc_nulls_last() for c, asc in spec]


def top_n_per_group(df: DataFrame, by: Sequence[str], order: Sequence[tuple[str, bool]], n: int,
                    position: str = "position") -> DataFrame:
    """The first ``n`` rows of each group under a total order, with their 1-based position.

    ``order`` must end with a unique tie-breaker.  Spark plans the ``row_number() <= n`` filter
    with a partial per-partition group limit before the shuffle, so at most ``n`` rows per
    group and input partition cross the network -- a hot group stays cheap.
    """
    w = Window.partitionBy(*by).orderBy(*order_keys(order))
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= n)


def top_k(df: DataFrame, order: Sequence[tuple[str, bool]], k: int, position: str = "position") -> DataFrame:
    """The global first ``k`` rows (planned as ``TakeOrderedAndProject``) with their position."""
    rows = df.orderBy(*order_keys(order)).limit(k)
    w = Window.orderBy(*order_keys(order))
    return rows.withColumn(position, F.row_number().over(w))


def head_tail(df: DataFrame, order: Sequence[tuple[str, bool]], n: int, end: str = "head") -> DataFrame:
    """The first or last ``n`` rows under an explicit order (a scan has no row order)."""
    if end == "tail":
        order = [(c, not asc) for c, asc in order]
    return df.orderBy(*order_keys(order)).limit(n)


def changed_rows(df: DataFrame, key: str, at: str, values: Sequence[str], span: str = "day") -> DataFrame:
    """The rows of a history in which ``values`` differ from the row before of the same key.

    ``at`` is unique for each key.  Rows are compared within each ``span`` of time first, and the first one of a span
    with the last one of the span before it, so a key with very many rows is spread over tasks.
    """
    state = F.struct(*values)
    spans = df.withColumns({"_span": F.date_trunc(span, at), "_state": state})
    within = Window.partitionBy(key, "_span").orderBy(at)
    spans = spans.withColumns({"_before": F.lag("_state").over(within), "_first": F.row_number().over(within) == 1})
    ends = spans.groupBy(key, "_span").agg(F.max_by("_state", at).alias("_last"))
    carried = ends.withColumn("_carried", F.lag("_last").over(Window.partitionBy(key).orderBy("_span"))).drop("_last")
    before = F.when(F.col("_first"), F.col("_carried")).otherwise(F.col("_before"))
    return spans.join(carried, [key, "_span"]).where(before.isNull() | ~F.col("_state").eqNullSafe(before)).select(*df.columns)
