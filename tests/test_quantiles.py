"""Exact grouped quantiles within one range of values and across many, against numpy's linear
interpolation."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import ranking


def _data():
    rng = random.Random(7)
    rows = []
    # A hot group with a third of the rows and many ties, small groups, a singleton, a null key.
    rows += [("hot", float(rng.randint(0, 300))) for _ in range(3000)]
    for g in range(20):
        rows += [(f"g{g}", rng.gauss(100, 30)) for _ in range(rng.randint(1, 300))]
    rows += [("single", 42.0), (None, 1.0), (None, 3.0), ("hot", None)]
    return rows


@pytest.mark.parametrize("range_values", [50, ranking.RANGE_VALUES], ids=["many-ranges", "one-range"])
def test_group_quantiles_are_exact(spark, monkeypatch, range_values):
    monkeypatch.setattr(ranking, "RANGE_VALUES", range_values)
    rows = _data()
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"q1": 0.25, "median": 0.5, "p99": 0.99}
    got = {r["g"]: r for r in ranking.group_quantiles(df, ["g"], "v", probs, count_alias="n").collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, values in groups.items():
        assert got[g]["n"] == len(values)
        for alias, p in probs.items():
            assert got[g][alias] == pytest.approx(float(np.percentile(values, 100 * p)), rel=1e-12, abs=1e-9)


@pytest.mark.parametrize("range_values", [50, ranking.RANGE_VALUES], ids=["many-ranges", "one-range"])
def test_global_quantiles(spark, monkeypatch, range_values):
    monkeypatch.setattr(ranking, "RANGE_VALUES", range_values)
    values = [float(x % 97) for x in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    row = ranking.group_quantiles(df, [], "v", {"median": 0.5, "q3": 0.75}).first()
    assert row["median"] == pytest.approx(float(np.percentile(values, 50)))
    assert row["q3"] == pytest.approx(float(np.percentile(values, 75)))


def test_one_value_dominates(spark, monkeypatch):
    monkeypatch.setattr(ranking, "RANGE_VALUES", 10)
    df = spark.range(200_000).selectExpr("if(id % 100 = 0, id, 7.0D) AS v")
    values = [float(i) if i % 100 == 0 else 7.0 for i in range(200_000)]
    got = ranking.group_quantiles(df, [], "v", {"median": 0.5, "p995": 0.995}).first().asDict()
    assert got == pytest.approx({"median": 7.0, "p995": float(np.percentile(values, 99.5))})


@pytest.mark.parametrize("bins", [64, ranking.BINS])
@pytest.mark.parametrize("prob", [0.0, 0.5, 0.37, 1.0])
def test_quantiles_by_refining_a_histogram(spark, monkeypatch, bins, prob):
    monkeypatch.setattr(ranking, "BINS", bins)
    rng = random.Random(3)
    rows = [(rng.choice([0.1, 0.2, None, 5.0]), rng.lognormvariate(0, 5), rng.randint(-3, 3), None, 1.3) for _ in range(501)]
    rows += [(1e300, -1e300, 4, None, 1.3), (-1e-300, 1e300, 4, None, 1.3)]
    df = spark.createDataFrame(rows, "ties double, wide double, whole int, empty double, same double")
    got = ranking.exact_quantile_values(df, {c: F.col(c) for c in df.columns}, prob)
    for name, values in zip(df.columns, zip(*rows)):
        known = [v for v in values if v is not None]
        assert got[name] == (pytest.approx(float(np.percentile(known, 100 * prob)), rel=1e-12) if known else None), name


def test_infinite_values_are_ranked(spark):
    df = spark.createDataFrame([(float("-inf"),), (1.0,), (2.0,), (float("inf"),), (float("inf"),)], "v double")
    assert ranking.exact_quantile_values(df, {"v": F.col("v")}) == {"v": 2.0}
