"""Product analytics over an event log (``event_id, ts, user_id, event_type, value, props``):
active users, daily cohorts with retention and lifetime value, an ordered funnel and
approximate daily users.  (Multi-arm conversion tests and hypothesis prioritisation live with
the other experiment statistics in :mod:`tessera.plans.experiments`.)

Every per-user step is a grouped aggregate or a join against one row per user, so a user with
a large share of the log is combined map-side (``distinct`` / ``min`` / ``sum`` partial
aggregates) before anything is shuffled by user; no user's events are gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.scalar import safe_div

#: Steps of the product funnel, in order.
FUNNEL_STEPS = ["view", "click", "signup", "purchase"]
#: Ages (days since the cohort date) covered by the cohort reports.
COHORT_AGES = 7


def _event_date() -> Column:
    return F.to_date("ts")


def user_days(events: DataFrame) -> DataFrame:
    """Distinct ``(user_id, event_date)`` pairs of events with a user and a time."""
    return (events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
            .select("user_id", _event_date().alias("event_date")).distinct())


def active_users(events: DataFrame) -> DataFrame:
    """Distinct users per day, ISO week (Monday) and month.  The log is first reduced to
    distinct user-days, then each user-day is counted once per grain."""
    days = events.where(F.col("ts").isNotNull()).select("user_id", _event_date().alias("d")).distinct()
    periods = F.array(
        F.struct(F.lit("day").alias("grain"), F.col("d").alias("period_start")),
        F.struct(F.lit("week").alias("grain"), F.to_date(F.date_trunc("week", "d")).alias("period_start")),
        F.struct(F.lit("month").alias("grain"), F.trunc("d", "month").alias("period_start")))
    expanded = days.select("user_id", F.inline(periods))
    return expanded.groupBy("grain", "period_start").agg(F.count_distinct("user_id").alias("users"))


def cohorts(events: DataFrame) -> DataFrame:
    """``user_id, cohort_date``: the date of each user's earliest event."""
    return user_days(events).groupBy("user_id").agg(F.min("event_date").alias("cohort_date"))


def _cohort_grid(events: DataFrame, users: DataFrame, ages: int) -> DataFrame:
    """Every cohort date with ages 0..``ages`` that do not pass the last event date."""
    last = events.agg(F.max(_event_date())).scalar()
    sizes = users.groupBy("cohort_date").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(ages))))
    return grid.where(F.date_add("cohort_date", F.col("age")) <= last)


def cohort_retention(events: DataFrame, ages: int = COHORT_AGES) -> DataFrame:
    """Share of each daily cohort with any event at each age 0..``ages``."""
    users = cohorts(events)
    aged = (user_days(events).join(users, "user_id")
            .select("cohort_date", F.datediff("event_date", "cohort_date").alias("age"))
            .where(F.col("age") <= ages))
    active = aged.groupBy("cohort_date", "age").agg(F.count(F.lit(1)).alias("active"))
    out = _cohort_grid(events, users, ages).join(active, ["cohort_date", "age"], "left")
    out = out.withColumn("active", F.coalesce("active", F.lit(0)).cast("bigint"))
    return out.select("cohort_date", F.col("age").cast("int").alias("age"), "cohort_size", "active",
                      safe_div("active", "cohort_size").alias("retention"))


def cohort_ltv(events: DataFrame, ages: int = COHORT_AGES, revenue_event: str = "purchase") -> DataFrame:
    """Purchase revenue per cohort and age, its running total and the total per cohort member.
    Purchases are summed per user and day before the join to the cohorts."""
    users = cohorts(events)
    daily = (events.where((F.col("event_type") == revenue_event) & F.col("user_id").isNotNull()
                          & F.col("ts").isNotNull())
             .groupBy("user_id", _event_date().alias("event_date")).agg(F.sum("value").alias("revenue")))
    aged = (daily.join(users, "user_id")
            .select("cohort_date", F.datediff("event_date", "cohort_date").alias("age"), "revenue")
            .where(F.col("age") <= ages))
    per = aged.groupBy("cohort_date", "age").agg(F.sum("revenue").alias("revenue"))
    out = _cohort_grid(events, users, ages).join(per, ["cohort_date", "age"], "left")
    out = out.withColumn("revenue", F.coalesce("revenue", F.lit(0.0)))
    running = Window.partitionBy("cohort_date").orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    out = out.withColumn("cum_revenue", F.sum("revenue").over(running))
    return out.select("cohort_date", F.col("age").cast("int").alias("age"), "cohort_size", "revenue", "cum_revenue",
                      safe_div("cum_revenue", "cohort_size").alias("ltv"))


def funnel(events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Users reaching each step in order: step 1 at the first event of its type, step k at the
    first step-k event at or after reaching step k-1.

    Each step joins that step's events with one row per user who reached the previous step
    (AQE splits a hot user's partition on the event side) and keeps the earliest qualifying
    time per user, a map-side-combined ``min``.
    """
    by_user = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    reached = (by_user.where(F.col("event_type") == steps[0])
               .groupBy("user_id").agg(F.min("ts").alias("reached_ts")))
    counts = [reached.agg(F.count(F.lit(1)).alias("users")).withColumn("step", F.lit(1))]
    for k, step in enumerate(steps[1:], start=2):
        nxt = by_user.where(F.col("event_type") == step).select("user_id", "ts")
        reached = (nxt.join(reached, "user_id").where(F.col("ts") >= F.col("reached_ts"))
                   .groupBy("user_id").agg(F.min("ts").alias("reached_ts")))
        counts.append(reached.agg(F.count(F.lit(1)).alias("users")).withColumn("step", F.lit(k)))
    table = counts[0]
    for c in counts[1:]:
        table = table.unionByName(c)
    names = F.array(*[F.lit(s) for s in steps])
    # One row per step (a handful), so this window's single partition holds len(steps) rows.
    by_step = Window.orderBy("step")
    first = F.first("users").over(by_step.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return table.select(
        F.col("step").cast("int").alias("step"), F.element_at(names, F.col("step")).alias("event_type"),
        F.col("users").cast("bigint").alias("users"),
        F.when(F.col("step") == 1, F.lit(1.0)).otherwise(safe_div("users", F.lag("users").over(by_step))).alias("rate_prev"),
        safe_div("users", first).alias("rate_first"))


def daily_users_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per event date and type (relative standard
    deviation ``rsd``): one fixed-size sketch per group, merged map-side."""
    return (events.where(F.col("ts").isNotNull())
            .groupBy(_event_date().alias("event_date"), "event_type")
            .agg(F.approx_count_distinct("user_id", rsd).alias("users")))


def daily_audience(events: DataFrame, precision: int = 14) -> DataFrame:
    """One mergeable sketch of the users of each day (``event_date, sketch``), 2**precision bytes at most.

    Estimates from it, and from merged ones, are off by about 1 / sqrt(2**precision) in the standard deviation.
    """
    seen = events.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull())
    return seen.groupBy(_event_date().alias("event_date")).agg(F.hll_sketch_agg("user_id", precision).alias("sketch"))


def audience_reach(daily: DataFrame) -> DataFrame:
    """Estimated number of different users in every range of days, from the daily sketches alone.

    Each first day gets the sketches from there on, which a running union merges; ranges of days number
    half the square of the days, and so do the unions.
    """
    ranges = daily.select(F.col("event_date").alias("first_day")).join(daily, F.col("first_day") <= F.col("event_date"))
    so_far = Window.partitionBy("first_day").orderBy("event_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranges.select("first_day", F.col("event_date").alias("last_day"), F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).alias("users"))
