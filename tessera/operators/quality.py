"""Declarative data-quality rules and their violation counts.

A rule is one of ``not_null(col)``, ``in_range(col, lo, hi)``, ``allowed(col, values)``,
``unique(*cols)`` and ``foreign_key(col, parent, parent_col)``.  All row-level rules are
counted in one scan (``count_if`` per rule); each uniqueness rule is one grouped count and
each foreign-key rule one anti join, so the work is a few shuffles whatever the table size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    """One named rule; build it with the helpers below."""
    name: str
    kind: str
    cols: tuple[str, ...]
    args: dict = field(default_factory=dict)


def not_null(col: str, name: str | None = None) -> Check:
    return Check(name or f"{col}_not_null", "row", (col,), {"bad": F.col(col).isNull()})


def in_range(col: str, lo=None, hi=None, name: str | None = None) -> Check:
    """Values outside ``[lo, hi]`` (bounds inclusive, either optional) are violations; nulls are not."""
    bad = F.lit(False)
    if lo is not None:
        bad = bad | (F.col(col) < F.lit(lo))
    if hi is not None:
        bad = bad | (F.col(col) > F.lit(hi))
    return Check(name or f"{col}_in_range", "row", (col,), {"bad": F.coalesce(bad, F.lit(False))})


def allowed(col: str, values: Sequence, name: str | None = None) -> Check:
    """Non-null values outside ``values`` are violations."""
    bad = F.col(col).isNotNull() & ~F.col(col).isin(list(values))
    return Check(name or f"{col}_allowed", "row", (col,), {"bad": F.coalesce(bad, F.lit(False))})


def unique(*cols: str, name: str | None = None) -> Check:
    """Rows beyond the first of each key tuple (nulls compare equal) are violations."""
    return Check(name or "_".join(cols) + "_unique", "unique", tuple(cols))


def foreign_key(col: str, parent: DataFrame, parent_col: str, name: str | None = None) -> Check:
    """Non-null values with no matching ``parent_col`` value in ``parent`` are violations."""
    return Check(name or f"{col}_foreign_key", "fk", (col,), {"parent": parent, "parent_col": parent_col})


def quality_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """One row per rule, in the given order: ``rule``, ``violations`` and ``rows`` (all rows)."""
    row_checks = [c for c in checks if c.kind == "row"]
    base = df.agg(F.count(F.lit(1)).alias("rows"),
                  *[F.count_if(c.args["bad"]).alias(f"_c{i}") for i, c in enumerate(row_checks)])
    parts: dict[str, DataFrame] = {}
    for i, c in enumerate(row_checks):
        parts[c.name] = base.select(F.col(f"_c{i}").alias("violations"))
    for c in checks:
        if c.kind == "unique":
            counts = df.groupBy(*c.cols).agg(F.count(F.lit(1)).alias("_n"))
            parts[c.name] = counts.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("violations"))
        elif c.kind == "fk":
            keys = c.args["parent"].select(F.col(c.args["parent_col"]).alias("_pk")).distinct()
            child = df.where(F.col(c.cols[0]).isNotNull())
            orphans = child.join(keys, child[c.cols[0]] == keys["_pk"], "left_anti")
            parts[c.name] = orphans.agg(F.count(F.lit(1)).alias("violations"))
    rows = base.select("rows").scalar()
    out = None
    for position, c in enumerate(checks):
        part = parts[c.name].select(F.lit(position).alias("_pos"), F.lit(c.name).alias("rule"),
                                    F.col("violations").cast("bigint").alias("violations"))
        out = part if out is None else out.unionByName(part)
    return out.orderBy("_pos").select("rule", "violations", rows.cast("bigint").alias("rows"))


__all__ = ["Check", "not_null", "in_range", "allowed", "unique", "foreign_key", "quality_checks"]
