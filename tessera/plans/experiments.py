"""A/B experiments: per-arm overview, cumulative metrics and lifts, anomalous users, rank-sum
reports on raw and cleaned data, sample adequacy, contamination checks and prioritisation.

``orders`` has one row per transaction (``transactionId``, ``visitorId``, ``date``,
``revenue``, ``group``, ``test_id``); ``visitors`` one row per test, day and arm with the
day's visitor count.  Many tests run side by side; every report is per ``test_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.pvalues import chi2_upper_p
from tessera.functions.scalar import round_half_even, safe_div
from tessera.operators.aggregates import competition_rank
from tessera.operators.ranking import group_quantiles
from tessera.operators.stats import mann_whitney, two_proportion_z

ARM_A, ARM_B = "A", "B"
#: Normal quantiles for a two-sided 5% test and 80% power.
Z_ALPHA_HALF, Z_POWER = 1.959964, 0.841621


def _arm_visitors(visitors: DataFrame) -> DataFrame:
    return visitors.groupBy("test_id", "group").agg(F.sum("visitors").cast("bigint").alias("visitors"))


def experiment_overview(orders: DataFrame, visitors: DataFrame) -> DataFrame:
    """Per test and arm: visitors, orders, buyers, revenue, conversion, order dates, and the
    rank-sum p-value comparing the arms' daily visitor counts (the same in both rows)."""
    per_arm = orders.groupBy("test_id", "group").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("visitorId").alias("buyers"),
        F.sum("revenue").alias("revenue"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    joined = _arm_visitors(visitors).join(per_arm, ["test_id", "group"], "full")
    balance = mann_whitney(visitors, "visitors", "group", ARM_A, ARM_B, by=["test_id"]).select(
        "test_id", F.col("p_value").alias("balance_p"))
    out = joined.join(balance, "test_id", "left")
    return out.select(
        "test_id", "group", F.coalesce("visitors", F.lit(0)).cast("bigint").alias("visitors"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        safe_div(F.coalesce("orders", F.lit(0)), "visitors").alias("conversion"),
        "first_date", "last_date", "balance_p")


def experiment_cumulative(orders: DataFrame, visitors: DataFrame) -> DataFrame:
    """Cumulative orders, buyers, revenue and visitors per test, arm and order date.

    Running totals are windows over one arm's days (bounded by the calendar, never by the
    number of orders).  Buyers are counted on the day of their first order, so a running sum
    gives distinct buyers to date.  Visitor days without orders and order days without a
    visitor count share one spine, so a missing day adds nothing and the total carries forward.
    """
    keys = ["test_id", "group"]
    daily = orders.groupBy(*keys, "date").agg(F.count(F.lit(1)).alias("d_orders"), F.sum("revenue").alias("d_revenue"))
    first = orders.groupBy(*keys, "visitorId").agg(F.min("date").alias("date"))
    new_buyers = first.groupBy(*keys, "date").agg(F.count(F.lit(1)).alias("d_buyers"))
    day_visitors = visitors.groupBy(*keys, "date").agg(F.sum("visitors").alias("d_visitors"))
    spine = (daily.select(*keys, "date", "d_orders", "d_revenue", F.lit(None).cast("bigint").alias("d_buyers"),
                          F.lit(None).cast("bigint").alias("d_visitors"))
             .unionByName(new_buyers.select(*keys, "date", F.lit(None).cast("bigint").alias("d_orders"),
                                            F.lit(None).cast("double").alias("d_revenue"), "d_buyers",
                                            F.lit(None).cast("bigint").alias("d_visitors")))
             .unionByName(day_visitors.select(*keys, "date", F.lit(None).cast("bigint").alias("d_orders"),
                                              F.lit(None).cast("double").alias("d_revenue"),
                                              F.lit(None).cast("bigint").alias("d_buyers"), "d_visitors")))
    per_day = spine.groupBy(*keys, "date").agg(
        F.sum("d_orders").alias("d_orders"), F.sum("d_revenue").alias("d_revenue"),
        F.sum("d_buyers").alias("d_buyers"), F.sum("d_visitors").alias("d_visitors"))
    upto = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_day.select(
        *keys, "date", F.col("d_orders").isNotNull().alias("_has_orders"),
        F.coalesce(F.sum("d_orders").over(upto), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.sum("d_buyers").over(upto), F.lit(0)).cast("bigint").alias("buyers"),
        F.coalesce(F.sum("d_revenue").over(upto), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum("d_visitors").over(upto), F.lit(0)).cast("bigint").alias("visitors"))
    return running.where("_has_orders").select(
        *keys, "date", "orders", "buyers", "revenue", "visitors",
        safe_div("revenue", "orders").alias("avg_check"), safe_div("orders", "visitors").alias("conversion"))


def cumulative_lift(cumulative: DataFrame) -> DataFrame:
    """Relative difference of arm B over arm A in cumulative average check and conversion, on
    the dates where both arms have a row."""
    a = cumulative.where(F.col("group") == ARM_A).select("test_id", "date", F.col("avg_check").alias("ca"),
                                                         F.col("conversion").alias("va"))
    b = cumulative.where(F.col("group") == ARM_B).select("test_id", "date", F.col("avg_check").alias("cb"),
                                                         F.col("conversion").alias("vb"))
    both = a.join(b, ["test_id", "date"])
    return both.select("test_id", "date", (safe_div("cb", "ca") - 1).alias("avg_check_lift"),
                       (safe_div("vb", "va") - 1).alias("conversion_lift"))


def anomaly_limits(orders: DataFrame, prob: float = 0.99) -> tuple[DataFrame, DataFrame]:
    """Per test: the exact ``prob`` quantile of orders per (visitor, arm) and of order revenue.
    Also returns the per-(visitor, arm) order counts used for the first limit."""
    per_visitor = orders.groupBy("test_id", "visitorId", "group").agg(F.count(F.lit(1)).alias("n_orders"))
    order_limit = group_quantiles(per_visitor, ["test_id"], "n_orders", {"order_limit": prob})
    revenue_limit = group_quantiles(orders, ["test_id"], "revenue", {"revenue_limit": prob})
    return order_limit.join(revenue_limit, "test_id", "full"), per_visitor


def anomalous_users(orders: DataFrame, prob: float = 0.99) -> DataFrame:
    """Visitors with strictly more orders in an arm than the order limit, or with an order
    strictly above the revenue limit -- one row per test and visitor, with both limits."""
    limits, per_visitor = anomaly_limits(orders, prob)
    heavy = (per_visitor.join(limits, "test_id").where(F.col("n_orders") > F.col("order_limit"))
             .select("test_id", "visitorId"))
    big = (orders.join(limits, "test_id").where(F.col("revenue") > F.col("revenue_limit"))
           .select("test_id", "visitorId"))
    flagged = heavy.unionByName(big).distinct()
    return flagged.join(limits, "test_id").select("test_id", "visitorId", "order_limit", "revenue_limit")


def _samples(orders: DataFrame, visitors: DataFrame, flagged: DataFrame) -> DataFrame:
    """Weighted samples of both metrics on raw and cleaned data: ``test_id, metric, data, group,
    value, weight``.  Non-buyers enter as one zero row per arm weighted by their number."""
    arm_visitors = _arm_visitors(visitors)
    per_buyer = orders.groupBy("test_id", "group", "visitorId").agg(F.count(F.lit(1)).cast("double").alias("value"))
    buyers = per_buyer.groupBy("test_id", "group").agg(F.count(F.lit(1)).alias("buyers"))
    zeros = arm_visitors.join(buyers, ["test_id", "group"], "full").select(
        "test_id", "group", F.lit(0.0).alias("value"),
        F.greatest(F.coalesce("visitors", F.lit(0)) - F.coalesce("buyers", F.lit(0)), F.lit(0)).cast("double").alias("weight"))
    clean_buyers = per_buyer.join(flagged, ["test_id", "visitorId"], "left_anti")
    clean_orders = orders.join(flagged, ["test_id", "visitorId"], "left_anti")

    def tag(df: DataFrame, metric: str, data: str) -> DataFrame:
        return df.select("test_id", F.lit(metric).alias("metric"), F.lit(data).alias("data"), "group",
                         F.col("value").cast("double").alias("value"), F.col("weight").cast("double").alias("weight"))

    one = F.lit(1.0).alias("weight")
    parts = [
        tag(per_buyer.select("test_id", "group", "value", one), "conversion", "raw"),
        tag(zeros, "conversion", "raw"),
        tag(clean_buyers.select("test_id", "group", "value", one), "conversion", "clean"),
        tag(zeros, "conversion", "clean"),
        tag(orders.select("test_id", "group", F.col("revenue").alias("value"), one), "avg_check", "raw"),
        tag(clean_orders.select("test_id", "group", F.col("revenue").alias("value"), one), "avg_check", "clean"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def experiment_report(orders: DataFrame, visitors: DataFrame, alpha: float = 0.05, prob: float = 0.99) -> DataFrame:
    """Uplift, rank-sum p-value and verdict for conversion and average check, on raw data and
    after removing every order of anomalous users (the zero count stays the raw one): four rows
    per test from one rank-sum job over all tests and metrics."""
    flagged = anomalous_users(orders, prob).select("test_id", "visitorId")
    samples = _samples(orders, visitors, flagged)
    keys = ["test_id", "metric", "data"]
    tests = mann_whitney(samples, "value", "group", ARM_A, ARM_B, by=keys, weight="weight", alpha=alpha)
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.lit(d).alias("data"))
                               for m in ("conversion", "avg_check") for d in ("raw", "clean")]))
    every = (orders.select("test_id").union(visitors.select("test_id")).distinct()
             .select("test_id", each.alias("_row")).select("test_id", "_row.*"))
    return every.join(tests, keys, "left").select(
        *keys, F.coalesce("n_a", F.lit(0)).cast("bigint").alias("n_a"), F.coalesce("n_b", F.lit(0)).cast("bigint").alias("n_b"),
        (safe_div("mean_b", "mean_a") - 1).alias("uplift"), "p_value", "reject")


def _arm_pairs(orders: DataFrame, visitors: DataFrame) -> DataFrame:
    """Per test: summed visitors and distinct buyers of each arm, side by side."""
    v = _arm_visitors(visitors)
    b = orders.groupBy("test_id", "group").agg(F.count_distinct("visitorId").alias("buyers"))
    arms = v.join(b, ["test_id", "group"], "full").withColumn("buyers", F.coalesce("buyers", F.lit(0)))
    return arms.groupBy("test_id").agg(
        F.sum(F.when(F.col("group") == ARM_A, F.col("visitors"))).cast("bigint").alias("visitors_a"),
        F.sum(F.when(F.col("group") == ARM_B, F.col("visitors"))).cast("bigint").alias("visitors_b"),
        F.sum(F.when(F.col("group") == ARM_A, F.col("buyers"))).cast("bigint").alias("buyers_a"),
        F.sum(F.when(F.col("group") == ARM_B, F.col("buyers"))).cast("bigint").alias("buyers_b"))


def sample_adequacy(orders: DataFrame, visitors: DataFrame) -> DataFrame:
    """Observed conversion per arm, relative effect, and whether the smaller arm reaches the
    per-arm size a two-proportion test needs (two-sided 5%, power 80%)."""
    t = _arm_pairs(orders, visitors)
    p_a, p_b = safe_div("buyers_a", "visitors_a"), safe_div("buyers_b", "visitors_b")
    t = t.withColumn("p_a", p_a).withColumn("p_b", p_b)
    z = (Z_ALPHA_HALF + Z_POWER) ** 2
    spread = F.col("p_a") * (1 - F.col("p_a")) + F.col("p_b") * (1 - F.col("p_b"))
    diff = F.col("p_b") - F.col("p_a")
    n_req = F.when(diff != 0, F.lit(z) * spread / (diff * diff))
    return t.select("test_id", "visitors_a", "visitors_b", "p_a", "p_b",
                    (safe_div("p_b", "p_a") - 1).alias("rel_change"),
                    F.abs(1 - safe_div("p_a", "p_b")).alias("abs_ratio_change"),
                    n_req.alias("n_required")).withColumn(
        "enough", F.least("visitors_a", "visitors_b") >= F.col("n_required"))


def arm_contamination(orders: DataFrame, visitors: DataFrame, srm_alpha: float = 0.01) -> DataFrame:
    """Buyers seen in both arms, and a chi-square test of the arm sizes against equal split."""
    per_buyer = orders.groupBy("test_id", "visitorId").agg(F.count_distinct("group").alias("_arms"))
    mixed = per_buyer.groupBy("test_id").agg(F.count(F.lit(1)).alias("buyers"),
                                             F.count_if(F.col("_arms") > 1).alias("both_arms"))
    v = _arm_pairs(orders, visitors).select("test_id", "visitors_a", "visitors_b")
    out = mixed.join(v, "test_id", "full")
    diff = F.col("visitors_a") - F.col("visitors_b")
    chi2 = safe_div(diff * diff, F.col("visitors_a") + F.col("visitors_b"))
    out = out.select("test_id", F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
                     F.coalesce("both_arms", F.lit(0)).cast("bigint").alias("both_arms"),
                     safe_div("both_arms", "buyers").alias("both_share"), "visitors_a", "visitors_b",
                     chi2.alias("chi2"))
    out = out.withColumn("p_value", chi2_upper_p(F.col("chi2")))
    return out.withColumn("srm", F.col("p_value") < srm_alpha)


def experiment_date_check(orders: DataFrame, visitors: DataFrame) -> DataFrame:
    """Order and visitor-count date ranges per test and whether they agree."""
    o = orders.groupBy("test_id").agg(F.min("date").alias("orders_first"), F.max("date").alias("orders_last"))
    v = visitors.groupBy("test_id").agg(F.min("date").alias("visitors_first"), F.max("date").alias("visitors_last"))
    out = o.join(v, "test_id", "full")
    agree = (F.col("orders_first").isNotNull() & F.col("visitors_first").isNotNull()
             & (F.col("orders_first") == F.col("visitors_first")) & (F.col("orders_last") == F.col("visitors_last")))
    return out.withColumn("agree", F.coalesce(agree, F.lit(False)))


def hypothesis_priority(hypotheses: DataFrame) -> DataFrame:
    """ICE = impact * confidence / efforts and RICE = reach * ICE (both rounded half to even to
    two places), their competition ranks (highest first) and how the rank moves between them.

    Input columns: ``id``, ``hypothesis``, ``reach``, ``impact``, ``confidence``, ``efforts``.
    """
    scored = hypotheses.select(
        "id", "hypothesis",
        round_half_even(F.col("impact") * F.col("confidence") / F.col("efforts"), 2).alias("ice"),
        round_half_even(F.col("reach") * F.col("impact") * F.col("confidence") / F.col("efforts"), 2).alias("rice"))
    ranked = competition_rank(scored, "ice", rank="ice_rank")
    ranked = competition_rank(ranked, "rice", rank="rice_rank")
    return ranked.select("id", "hypothesis", "ice", "rice", "ice_rank", "rice_rank",
                         (F.col("ice_rank") - F.col("rice_rank")).cast("int").alias("rank_change"))


def multi_arm_test(events: DataFrame, assignments: DataFrame, success: str = "purchase",
                   pairs=(("A1", "A2"), ("A1", "B"), ("A2", "B")), alpha: float = 0.05) -> DataFrame:
    """Pooled two-proportion z-tests of conversion between each pair of arms, with a Bonferroni
    correction over the pairs.  ``assignments`` maps ``user_id`` to ``arm``; a user counts in
    an arm when it has any event, and converts with any ``success`` event."""
    per_user = events.groupBy("user_id").agg(F.max(F.col("event_type") == success).alias("_bought"))
    arms = (per_user.join(assignments, "user_id").groupBy("arm")
            .agg(F.count(F.lit(1)).alias("users"), F.count_if("_bought").alias("buyers")))
    pair_df = events.sparkSession.createDataFrame(list(pairs), "arm_x string, arm_y string")
    x = arms.select(F.col("arm").alias("arm_x"), F.col("users").alias("users_x"), F.col("buyers").alias("buyers_x"))
    y = arms.select(F.col("arm").alias("arm_y"), F.col("users").alias("users_y"), F.col("buyers").alias("buyers_y"))
    # One row per arm on each side: bounded lookups.
    both = pair_df.join(F.broadcast(x), "arm_x").join(F.broadcast(y), "arm_y")
    z, p = two_proportion_z(F.col("buyers_x"), F.col("users_x"), F.col("buyers_y"), F.col("users_y"))
    return both.select("arm_x", "arm_y", F.col("users_x").cast("bigint").alias("users_x"),
                       F.col("users_y").cast("bigint").alias("users_y"),
                       safe_div("buyers_x", "users_x").alias("p_x"), safe_div("buyers_y", "users_y").alias("p_y"),
                       z.alias("z"), p.alias("p_value")).withColumn(
        "reject", F.col("p_value") < F.lit(alpha / len(pairs)))


__all__ = ["experiment_overview", "experiment_cumulative", "cumulative_lift", "anomalous_users",
           "experiment_report", "sample_adequacy", "arm_contamination", "experiment_date_check",
           "hypothesis_priority", "multi_arm_test"]
