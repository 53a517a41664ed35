"""Join helpers that treat null keys as equal, and a constant key for global aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GLOBAL_KEY = "_all"


def with_global_key(df: DataFrame) -> DataFrame:
    """Add a constant grouping key, so a global aggregate can use the grouped code path."""
    return df.withColumn(GLOBAL_KEY, F.lit(0))


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
            broadcast_right: bool = False) -> DataFrame:
    """Equi-join on ``keys`` where null equals null (``<=>``); the key columns appear once.

    ``broadcast_right`` is only for a right side whose size is bounded by construction
    (one row per group of a bounded key, a fixed lookup table).
    """
    keys = list(keys)
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                           *[F.col(c) for c in right.columns if c not in keys])
    if broadcast_right:
        renamed = F.broadcast(renamed)
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])
