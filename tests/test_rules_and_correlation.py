"""Ordered cleaning rules and the correlation matrix against pandas, step by step."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tessera.operators.cleaning import Rule, apply_rules, rule_medians
from tessera.operators.correlation import corr_matrix


def _filtered(table: pd.DataFrame, rules: list[Rule]) -> tuple[pd.DataFrame, list]:
    medians = []
    for rule in rules:
        median = table[rule.column].median() if rule.fill else None
        medians.append(None if median is None or np.isnan(median) else median)
        value = table[rule.column] if medians[-1] is None else table[rule.column].fillna(median)
        keep = value.between(-np.inf if rule.lo is None else rule.lo, np.inf if rule.hi is None else rule.hi)
        table = table.assign(**{rule.column: value})[keep | (value.isna() & rule.keep_null)]
    return table, medians


@pytest.mark.parametrize("rules", [
    [Rule("a", 10, 90, fill=True), Rule("b", 5, None, fill=True), Rule("c", None, 80, fill=True)],
    # The first median lies outside its own bounds, so rows without a value go and later medians change.
    [Rule("a", 80, 99, fill=True), Rule("b", 5, None, fill=True), Rule("c", None, 80, keep_null=True)],
    # A column that is filled once and tested again.
    [Rule("a", 10, 90, fill=True), Rule("a", 55, None, fill=True), Rule("c", None, 80, fill=True)],
    [Rule("empty", 0, 1, fill=True, keep_null=True), Rule("b", 50, None, fill=True)],
], ids=["all-pass", "fill-fails", "column-twice", "no-values"])
def test_rule_medians_are_those_of_step_by_step_cleaning(spark, rules):
    rng = np.random.default_rng(5)
    table = pd.DataFrame({c: rng.uniform(0, 100, 400) for c in "abc"}).mask(rng.random((400, 3)) < 0.2)
    table["b"] += table["a"].fillna(0) / 3
    table["empty"] = np.nan
    df = spark.createDataFrame([tuple(None if np.isnan(v) else float(v) for v in row) for row in table.to_numpy()], "a double, b double, c double, empty double")
    expected, medians = _filtered(table, rules)
    got = rule_medians(df, rules)
    assert [m for m in got if m is not None] == pytest.approx([m for m in medians if m is not None])
    assert apply_rules(df, rules, got).count() == len(expected)


def test_corr_matrix_matches_pandas(spark):
    rng = np.random.default_rng(1)
    table = pd.DataFrame({"a": rng.normal(1e7, 3, 3000), "b": rng.normal(0, 1, 3000)})
    table["c"] = table["a"] * 2 + table["b"] * 5
    table = table.mask(rng.random(table.shape) < 0.3)
    table["same"], table["empty"] = 0.1, np.nan
    table["step"] = np.where(table["a"].isna(), table.index, 1.3)  # constant wherever a is known
    df = spark.createDataFrame([tuple(None if np.isnan(v) else float(v) for v in row) for row in table.to_numpy()],
                               ", ".join(f"{c} double" for c in table)).repartition(7)
    got = {(r["x"], r["y"]): r for r in corr_matrix(df, list(table)).collect()}
    assert len(got) == 15
    for (x, y), row in got.items():
        both = table[[x, y]].dropna()
        assert row["pairs"] == len(both)
        if len(both) < 2 or both[x].nunique() == 1 or both[y].nunique() == 1:
            assert row["r"] is None, (x, y)
        else:
            assert row["r"] == pytest.approx(np.corrcoef(both[x], both[y])[0, 1], rel=1e-7), (x, y)


def test_corr_matrix_of_an_empty_table(spark):
    rows = corr_matrix(spark.createDataFrame([], "a double, b int"), ["b", "a"]).collect()
    assert [tuple(r) for r in rows] == [("a", "b", 0, None)]
