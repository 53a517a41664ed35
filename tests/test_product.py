"""Product reports without reference SQL: approximate counts and small made-up logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tessera.jobs import product as product_jobs
from tessera.plans import product


def test_daily_users_within_five_percent(spark, sf001):
    events = spark.read.parquet(f"{sf001}/events.parquet")
    exact = {(r[0], r[1]): r[2] for r in events.groupBy(F.to_date("ts"), "event_type")
             .agg(F.count_distinct("user_id")).collect()}
    approx = {(r["event_date"], r["event_type"]): r["users"]
              for r in product_jobs.daily_users_approx(spark, sf001).collect()}
    assert set(approx) == {k for k in exact if k[0] is not None}
    for key, users in approx.items():
        assert abs(users - exact[key]) <= 0.05 * exact[key], (key, users, exact[key])


def _log(spark, rows):
    # Made-up events: (user, minutes after midnight on 1 Jan 2024, type, value).
    start = dt.datetime(2024, 1, 1)
    data = [(i, start + dt.timedelta(minutes=m), u, t, v) for i, (u, m, t, v) in enumerate(rows)]
    return spark.createDataFrame(data, "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, "
                                       "value double").withColumn("props", F.lit(None).cast("string"))


def test_funnel_needs_steps_in_order(spark):
    rows = [(1, 0, "view", 0.0), (1, 1, "click", 0.0), (1, 2, "signup", 0.0), (1, 3, "purchase", 9.0),
            (2, 5, "click", 0.0), (2, 6, "view", 0.0), (2, 7, "signup", 0.0),  # click before view
            (3, 0, "view", 0.0), (3, 1, "click", 0.0), (3, 1, "click", 0.0),
            (4, 0, "purchase", 1.0)]
    got = [(r["step"], r["users"], r["rate_prev"]) for r in product.funnel(_log(spark, rows)).orderBy("step").collect()]
    assert got == [(1, 3, 1.0), (2, 2, 2 / 3), (3, 1, 0.5), (4, 1, 1.0)]


def test_funnel_with_no_views_gives_null_rates(spark):
    got = product.funnel(_log(spark, [(1, 0, "click", 0.0)])).orderBy("step").collect()
    assert [r["users"] for r in got] == [0, 0, 0, 0]
    assert got[1]["rate_prev"] is None and got[1]["rate_first"] is None


def test_cohort_grid_stops_at_the_last_event_date(spark):
    day = 24 * 60
    rows = [(1, 0, "view", 0.0), (1, 2 * day, "purchase", 5.0), (2, day, "view", 0.0), (2, 3 * day, "view", 0.0)]
    ret = {(r["cohort_date"].day, r["age"]): r["active"] for r in product.cohort_retention(_log(spark, rows)).collect()}
    assert ret == {(1, 0): 1, (1, 1): 0, (1, 2): 1, (1, 3): 0, (2, 0): 1, (2, 1): 0, (2, 2): 1}
    ltv = {(r["cohort_date"].day, r["age"]): r["cum_revenue"] for r in product.cohort_ltv(_log(spark, rows)).collect()}
    assert ltv[(1, 1)] == 0.0 and ltv[(1, 2)] == 5.0 and ltv[(1, 3)] == 5.0


def test_audience_of_every_range_of_days(spark, sf001, tmp_path):
    """Days come in two loads; the second one reads no event of the days before the last stored one."""
    days = spark.read.parquet(f"{sf001}/events.parquet").where("ts is not null and user_id is not null").select(
        "ts", "user_id", F.to_date("ts").alias("day")).toPandas()
    users = {d: set(part["user_id"]) for d, part in days.groupby("day")}
    known = sorted(users)
    events, store = spark.read.parquet(f"{sf001}/events.parquet"), str(tmp_path / "daily")
    half = known[len(known) // 2]
    early = {tuple(r) for r in product.audience_reach(product_jobs.summarise_new_days(events.where(F.to_date("ts") < half), store)).collect()}
    late_only = events.where(F.to_date("ts") >= known[len(known) // 2 - 1])
    got = {tuple(r) for r in product.audience_reach(product_jobs.summarise_new_days(late_only, store)).collect()}
    assert early <= got and len(got) == len(known) * (len(known) + 1) // 2
    for first, last, estimate in got:
        exact = len(set().union(*[users[d] for d in known if first <= d <= last]))
        assert abs(estimate - exact) <= max(1, 0.05 * exact), (first, last, estimate, exact)
    assert got == {tuple(r) for r in product_jobs.audience_reach(spark, sf001).collect()}
