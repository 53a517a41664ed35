"""Statistical operators against hand-computed cases and plain-Python versions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tessera.jobs import billing as billing_jobs
from tessera.jobs import experiments as experiment_jobs
from tessera.jobs import games as games_jobs
from tessera.operators import ranking
from tessera.operators.stats import mann_whitney, welch_test
from tessera.plans import experiments
from tessera.sources.io import read_table
from tests import stats_reference as ref


def close(a, b, rel=1e-6, abs_=1e-9):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
        return (a is None or (isinstance(a, float) and math.isnan(a))) and b is None
    return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)


def test_welch_hand_case(spark):
    df = spark.createDataFrame([("a", 0.0), ("a", 2.0), ("b", 2.0), ("b", 4.0)], "arm string, v double")
    row = welch_test(df, "v", F.col("arm") == "a", F.col("arm") == "b").first()
    assert close(row["t_stat"], -1.414214, rel=1e-6)
    assert close(row["df"], 2.0)
    assert close(row["p_value"], 0.292893, rel=1e-5)
    assert row["reject"] is False


def test_welch_empty_arm_gives_nulls(spark):
    df = spark.createDataFrame([("a", 0.0), ("a", 2.0)], "arm string, v double")
    row = welch_test(df, "v", F.col("arm") == "a", F.col("arm") == "b").first()
    assert row["n_b"] == 0 and row["t_stat"] is None and row["p_value"] is None and row["reject"] is None


def test_mann_whitney_hand_case(spark):
    rows = [("A", 1.0), ("A", 2.0), ("A", 2.0), ("B", 2.0), ("B", 3.0), ("B", 4.0)]
    df = spark.createDataFrame(rows, "arm string, v double")
    row = mann_whitney(df, "v", "arm", "A", "B").first()
    assert row["u_a"] == 1.0
    assert close(row["p_value"], 0.164160, rel=1e-5)


def test_mann_whitney_weighted_zeros(spark):
    # Arm A: 5 visitors, buyers with 1 and 2 orders (3 zeros); arm B: 4 visitors, one buyer (3 zeros).
    rows = [("A", 1.0, 1.0), ("A", 2.0, 1.0), ("A", 0.0, 3.0), ("B", 1.0, 1.0), ("B", 0.0, 3.0)]
    df = spark.createDataFrame(rows, "arm string, v double, w double")
    row = mann_whitney(df, "v", "arm", "A", "B", weight="w").first()
    assert row["u_a"] == 12.0 and row["n_a"] == 5 and row["n_b"] == 4
    expanded = [0.0] * 3 + [1.0, 2.0], [0.0] * 3 + [1.0]
    u, p = ref.mann_whitney(*expanded)
    assert u == 12.0 and close(row["p_value"], p)


def test_mann_whitney_property_u_sum(spark, monkeypatch):
    import numpy as np
    monkeypatch.setattr(ranking, "RANGE_VALUES", 4)
    rng = np.random.default_rng(7)
    values = rng.integers(0, 20, 300).astype(float)
    arms = rng.choice(["A", "B"], 300)
    df = spark.createDataFrame(list(zip(arms.tolist(), values.tolist())), "arm string, v double")
    row = mann_whitney(df, "v", "arm", "A", "B").first()
    a = values[arms == "A"].tolist()
    b = values[arms == "B"].tolist()
    u, p = ref.mann_whitney(a, b)
    assert close(row["u_a"], u) and close(row["p_value"], p)


def test_revenue_tests_match_reference(spark, sf001):
    bills = billing_jobs.monthly_bill(spark, sf001).toPandas()
    got = {r["comparison"]: r for r in billing_jobs.revenue_tests(spark, sf001).collect()}
    arms = {"plan": (bills[bills.tariff == "smart"].revenue, bills[bills.tariff == "ultra"].revenue),
            "city": (bills[bills.city == "Москва"].revenue, bills[bills.city != "Москва"].revenue)}
    for name, (a, b) in arms.items():
        t, df, p = ref.welch(a.tolist(), b.tolist())
        row = got[name]
        assert row["n_a"] == len(a) and row["n_b"] == len(b)
        assert close(row["t_stat"], t) and close(row["df"], df) and close(row["p_value"], p)
        assert row["reject"] == (p < 0.05)


def test_score_tests_match_reference(spark, sf001):
    games = games_jobs.clean_games(spark, sf001).toPandas()
    g = games[(games.year_of_release >= 2014) & (games.year_of_release <= 2016) & games.user_score.notna()]
    got = {r["comparison"]: r for r in games_jobs.score_tests(spark, sf001).collect()}
    arms = {"platform": (g[g.platform == "xone"].user_score, g[g.platform == "pc"].user_score),
            "genre": (g[g.genre == "Action"].user_score, g[g.genre == "Sports"].user_score)}
    for name, (a, b) in arms.items():
        t, df, p = ref.welch(a.tolist(), b.tolist())
        row = got[name]
        assert row["n_a"] == len(a) and close(row["t_stat"], t) and close(row["p_value"], p)


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_experiment_report_matches_reference(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    orders = read_table(spark, root, "ab_orders").toPandas()
    visitors = read_table(spark, root, "ab_visitors").toPandas()
    flagged = experiment_jobs.anomalous_users(spark, root).toPandas()
    got = {(r["test_id"], r["metric"], r["data"]): r for r in experiment_jobs.experiment_report(spark, root).collect()}
    for test_id in sorted(orders.test_id.unique()):
        o = orders[orders.test_id == test_id]
        bad = set(flagged[flagged.test_id == test_id].visitorId)
        for data in ("raw", "clean"):
            oo = o if data == "raw" else o[~o.visitorId.isin(bad)]
            samples = {}
            for arm in ("A", "B"):
                raw_buyers = o[o.group == arm].visitorId.nunique()
                visits = visitors[(visitors.test_id == test_id) & (visitors.group == arm)].visitors.sum()
                counts = oo[oo.group == arm].groupby("visitorId").size().astype(float).tolist()
                samples[arm] = (counts + [0.0] * max(int(visits) - raw_buyers, 0), oo[oo.group == arm].revenue.tolist())
            for metric, idx in (("conversion", 0), ("avg_check", 1)):
                a, b = samples["A"][idx], samples["B"][idx]
                u, p = ref.mann_whitney(a, b)
                row = got[(test_id, metric, data)]
                assert row["n_a"] == len(a) and row["n_b"] == len(b)
                assert close(row["p_value"], p, rel=1e-6), (test_id, metric, data, row["p_value"], p)
                uplift = (sum(b) / len(b)) / (sum(a) / len(a)) - 1 if a and b and sum(a) else None
                assert close(row["uplift"], uplift), (test_id, metric, data)


def test_experiment_overview_balance(spark, sf001):
    visitors = read_table(spark, sf001, "ab_visitors").toPandas()
    got = experiment_jobs.experiment_overview(spark, sf001).toPandas()
    for test_id, grp in visitors.groupby("test_id"):
        _, p = ref.mann_whitney(grp[grp.group == "A"].visitors.tolist(), grp[grp.group == "B"].visitors.tolist())
        for v in got[got.test_id == test_id].balance_p:
            assert close(v, p)


def test_arm_contamination_chi2(spark, sf001):
    got = experiment_jobs.arm_contamination(spark, sf001).toPandas()
    for _, r in got.iterrows():
        chi2 = (r.visitors_a - r.visitors_b) ** 2 / (r.visitors_a + r.visitors_b)
        assert close(r.chi2, chi2) and close(r.p_value, math.erfc(math.sqrt(chi2 / 2)))
        assert r.srm == (r.p_value < 0.01)


def test_hypothesis_ranks_are_competition_ranks(spark):
    rows = [(1, "h1", 1, 8, 8, 1), (2, "h2", 10, 4, 4, 2), (3, "h3", 1, 4, 4, 2), (4, "h4", 3, 5, 5, 8)]
    df = spark.createDataFrame(rows, "id bigint, hypothesis string, reach int, impact int, confidence int, efforts int")
    got = {r["id"]: r for r in experiments.hypothesis_priority(df).collect()}
    assert got[1]["ice"] == 64.0 and got[1]["ice_rank"] == 1
    assert got[2]["ice_rank"] == 2 and got[3]["ice_rank"] == 2 and got[4]["ice_rank"] == 4
    assert got[4]["ice"] == 3.12  # 25 / 8 = 3.125 rounds half to even
    assert got[2]["rice_rank"] == 1 and got[2]["rank_change"] == 1
