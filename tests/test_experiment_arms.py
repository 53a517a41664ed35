"""Experiment reports where an arm, or a whole test, has no orders (made-up tests)."""

from __future__ import annotations

import datetime as dt

from tessera.plans import experiments


def _tables(spark):
    day = dt.date(2019, 8, 1)
    orders = spark.createDataFrame([(1, 10, day, 100.0, "A", 1), (2, 11, day, 50.0, "A", 1)],
                                   "transactionId long, visitorId long, date date, revenue double, `group` string, test_id long")
    visitors = spark.createDataFrame([(day, "A", 20, 1), (day, "B", 30, 1), (day, "A", 5, 2), (day, "B", 6, 2)],
                                     "date date, `group` string, visitors long, test_id long")
    return orders, visitors


def test_overview_counts_no_orders_as_no_conversion(spark):
    got = {(r["test_id"], r["group"]): r["conversion"] for r in experiments.experiment_overview(*_tables(spark)).collect()}
    assert got == {(1, "A"): 0.1, (1, "B"): 0.0, (2, "A"): 0.0, (2, "B"): 0.0}


def test_adequacy_counts_no_buyers_as_zero(spark):
    got = {r["test_id"]: (r["p_a"], r["p_b"]) for r in experiments.sample_adequacy(*_tables(spark)).collect()}
    assert got == {1: (0.1, 0.0), 2: (0.0, 0.0)}


def test_report_has_four_rows_for_each_test(spark):
    rows = experiments.experiment_report(*_tables(spark)).collect()
    assert sorted((r["test_id"], r["metric"], r["data"]) for r in rows) == [
        (t, m, d) for t in (1, 2) for m in ("avg_check", "conversion") for d in ("clean", "raw")]
    assert all(r["p_value"] is None and r["n_b"] == 0 for r in rows if r["metric"] == "avg_check")
