"""Cleaning: fills, repairs, recodes, deduplication and ordered filter rules."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.scalar import in_range
from tessera.operators.ranking import exact_quantile_values, group_quantiles


def fill_group_median(df: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    """Replace nulls in ``col`` by the exact median of its group over the current rows.

    Rows with a null group key, and groups with no value at all, keep their null (as a
    pandas group-by, which drops null keys).  The per-group medians are one row per group,
    so AQE turns the join back into a broadcast once it has measured them.
    """
    by = list(by)
    med = group_quantiles(df, by, col, {"_fill": 0.5})
    joined = df.join(med, on=by, how="left")
    return joined.withColumn(col, F.coalesce(F.col(col), F.col("_fill").cast(dict(df.dtypes)[col]))).select(*df.columns)


def fill_by_ratio(df: DataFrame, target: str, basis: str) -> DataFrame:
    """Null ``target`` becomes ``basis / k`` with ``k = mean(basis) / mean(target)`` over the rows
    that have a target.  ``k`` comes from a one-row aggregate fetched as a literal."""
    has = F.col(target).isNotNull()
    row = df.agg(F.avg(F.when(has, F.col(basis))).alias("b"), F.avg(F.col(target)).alias("t")).first()
    if row is None or row["b"] is None or not row["t"]:
        return df
    k = row["b"] / row["t"]
    return df.withColumn(target, F.coalesce(F.col(target), F.col(basis) / F.lit(k)))


def repair_scale(col: str, threshold: float = 9, divisor: float = 10) -> Column:
    """A value at or above ``threshold`` is divided once by ``divisor`` (a slipped decimal point)."""
    return F.when(F.col(col) >= threshold, F.col(col) / divisor).otherwise(F.col(col))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """The first row of each key tuple under ``order`` (null keys compare equal).

    Implemented as ``min(struct(order, row))`` per key: an ordinary aggregate with map-side
    partial minimums, so a key holding a third of the rows still ships one row per partition.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    order_col = F.col(order) if isinstance(order, str) else order
    packed = F.min(F.struct(order_col.alias("_o"), *[F.col(c) for c in others])).alias("_first")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in others])


@dataclass(frozen=True)
class Rule:
    """One ordered cleaning rule: optionally fill nulls with the current median, then keep rows
    within inclusive bounds (nulls fail unless ``keep_null``)."""

    column: str
    lo: float | None = None
    hi: float | None = None
    fill: bool = False
    keep_null: bool = False

    def predicate(self, value: Column | None = None) -> Column:
        """The keep condition, on the column itself or on a given expression of it."""
        return in_range(F.col(self.column) if value is None else value, self.lo, self.hi,
                        keep_null=self.keep_null)


def _fill_value(df: DataFrame, rule: Rule, median) -> Column:
    return F.coalesce(F.col(rule.column), F.lit(median).cast(dict(df.dtypes)[rule.column]))


def rule_medians(df: DataFrame, rules: Sequence[Rule]) -> list:
    """The fill value of each rule (``None`` for rules without a fill): the exact median over the
    survivors of the earlier rules.  Columns without nulls need none and are not looked at.

    All medians are searched at once, on the assumption that filled values pass their own rule.
    Where one doesn't, the later medians are searched again without the rows that it loses.
    """
    medians, types, start = [None] * len(rules), dict(df.dtypes), 0
    gaps = df.agg(F.lit(0), *[F.count_if(F.col(c).isNull()).alias(c) for c in {r.column for r in rules if r.fill}]).first()
    while start < len(rules):
        current, wanted, reached, end = apply_rules(df, rules[:start], medians[:start]), {}, F.lit(True), start
        while end < len(rules) and rules[end].column not in {rules[i].column for i in wanted}:
            rule = rules[end]
            passes = rule.predicate()
            if rule.fill and gaps[rule.column]:
                wanted[end] = F.when(reached, F.col(rule.column))
                passes = passes | F.col(rule.column).isNull()
            reached, end = reached & passes, end + 1
        if wanted:
            found = exact_quantile_values(current, wanted)
            kept = df.sparkSession.range(1).select(*[rules[i].predicate(F.lit(found[i]).cast(types[rules[i].column])).alias(str(i)) for i in wanted]).first()
            end = next((i + 1 for i in wanted if not kept[str(i)]), end)
            medians[start:end] = [found.get(i) for i in range(start, end)]
        start = end
    return medians


def apply_rules(df: DataFrame, rules: Sequence[Rule], medians: Sequence | None = None) -> DataFrame:
    """Apply the rules in order, each on the survivors of the previous one.  Each median is taken
    over the rows that survived the earlier rules, so the order matters."""
    medians = list(medians) if medians is not None else rule_medians(df, rules)
    current = df
    for rule, median in zip(rules, medians):
        if median is not None:
            current = current.withColumn(rule.column, _fill_value(current, rule, median))
        current = current.where(rule.predicate())
    return current


def first_failed_rule(df: DataFrame, rules: Sequence[Rule], medians: Sequence) -> Column:
    """The 1-based number of the first rule a row fails under ordered application, 0 if none.

    A row reaching rule ``i`` passed all earlier rules, and fills only replace nulls, so
    testing each rule on the filled value in order gives the same answer as filtering step
    by step -- in one pass."""
    expr = None
    for i, (rule, median) in enumerate(zip(rules, medians), start=1):
        value = _fill_value(df, rule, median) if median is not None else F.col(rule.column)
        cond = ~rule.predicate(value)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return F.lit(0) if expr is None else expr.otherwise(F.lit(0))


def rule_attrition(df: DataFrame, rules: Sequence[Rule], medians: Sequence | None = None) -> DataFrame:
    """Rows entering and leaving each rule, rows lost, and the loss as a percent of the input."""
    medians = list(medians) if medians is not None else rule_medians(df, rules)
    spark = df.sparkSession
    lost = (df.select(first_failed_rule(df, rules, medians).alias("rule"))
            .groupBy("rule").agg(F.count(F.lit(1)).alias("lost")))
    names = spark.createDataFrame([(0, None)] + [(i, r.column) for i, r in enumerate(rules, start=1)],
                                  "rule int, column string")
    table = names.join(lost, "rule", "left").withColumn("lost", F.coalesce("lost", F.lit(0)))
    # At most one row per rule: a single-partition window over this table is bounded.
    everything = Window.partitionBy()
    upto = Window.orderBy("rule").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("lost").over(everything)
    passed_before = F.sum(F.when(F.col("rule") > 0, F.col("lost")).otherwise(0)).over(upto)
    out = table.select("rule", "column", "lost", total.alias("_total"), passed_before.alias("_lost_upto"))
    rows_out = F.col("_total") - F.col("_lost_upto")
    return (out.where(F.col("rule") > 0)
            .select("rule", "column", (rows_out + F.col("lost")).cast("bigint").alias("rows_in"),
                    rows_out.cast("bigint").alias("rows_out"), F.col("lost").cast("bigint").alias("lost"),
                    (100 * F.try_divide(F.col("lost").cast("double"), F.col("_total"))).alias("lost_pct")))
