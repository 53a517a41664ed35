"""Estimates within their stated error, and the pivot whose columns depend on the data."""

from __future__ import annotations

import pandas as pd
import pytest

from tessera.catalog import REPORTS
from tessera.plans.sql import reference_sql
from tests.conftest import duckdb_frame

ACTIVE_LINES = """
SELECT CAST(date_trunc('month', day) AS DATE) AS month, count(DISTINCT user_id) AS users
FROM (SELECT user_id, call_date AS day FROM calls UNION ALL SELECT user_id, message_date FROM messages
      UNION ALL SELECT user_id, session_date FROM internet)
WHERE day IS NOT NULL GROUP BY 1"""
SESSIONS = """
SELECT CAST(date_trunc('month', session_date) AS DATE) AS month, mb_used
FROM (SELECT DISTINCT id, session_date, mb_used FROM internet) WHERE session_date IS NOT NULL"""


def test_active_lines_are_within_five_percent(spark, sf001):
    got = {pd.Timestamp(r["month"]): r["active_users"] for r in REPORTS["active_lines_approx"](spark, sf001).collect()}
    exact = duckdb_frame(sf001, ACTIVE_LINES).set_index("month")["users"].to_dict()
    assert got == pytest.approx(exact, rel=0.05) and len(got) > 1


def test_session_quantiles_are_observed_values_of_nearly_that_rank(spark, sf001):
    sizes = {month: part["mb_used"].astype(float) for month, part in duckdb_frame(sf001, SESSIONS).groupby("month")}
    rows = REPORTS["session_size_quantiles"](spark, sf001).collect()
    assert len(rows) == len(sizes) > 1
    for row in rows:
        values = sizes[pd.Timestamp(row["month"])]
        assert row["sessions"] == len(values)
        for name, share in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert (values == row[name]).any()
            assert (values < row[name]).mean() - 0.01 <= share <= (values <= row[name]).mean() + 0.01


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_platform_pivot_holds_the_five_leading_platforms(spark, tables, request):
    root = request.getfixturevalue(tables)
    games = duckdb_frame(root, reference_sql("clean_games"))
    leading = games.groupby("platform")["total_sales"].sum().reset_index().sort_values(["total_sales", "platform"], ascending=[False, True])["platform"][:5]
    sums = games.groupby(["year_of_release", "platform"])["total_sales"].sum()
    got = REPORTS["platform_year_pivot"](spark, root).toPandas().set_index("year_of_release")
    assert sorted(got.columns) == sorted(f"p_{p}" for p in leading)
    assert sorted(got.index) == sorted(games["year_of_release"].unique())
    for year, row in got.iterrows():
        for platform in leading:
            expected = sums.get((year, platform))
            assert pd.isna(row[f"p_{platform}"]) if expected is None else row[f"p_{platform}"] == pytest.approx(float(expected)), (year, platform)
