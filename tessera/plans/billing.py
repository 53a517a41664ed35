"""Mobile operator billing: monthly usage, bills, plan statistics and revenue tests.

Inputs are the raw usage logs (``calls``, ``messages``, ``internet``), the subscriber table
``users`` and the plan table ``tariffs``.  Usage rows sharing an ``id`` are copies of one event
and count once.  Months are keyed on year and month (first day of the month).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.scalar import ceil_units, month_start, overage, safe_div
from tessera.operators.keys import join_on
from tessera.operators.profiling import histogram
from tessera.operators.ranking import group_quantiles
from tessera.operators.relational import top_n_per_group
from tessera.operators.stats import welch_tests
from tessera.session import ensure_checkpoint_dir

USAGE_COLUMNS = ["user_id", "month", "calls", "minutes", "messages", "mb_used"]
BILL_COLUMNS = ["user_id", "month", "tariff", "city", "calls", "minutes", "messages", "mb_used",
                "extra_gb", "revenue"]
MB_PER_GB = 1024


def distinct_calls(calls: DataFrame) -> DataFrame:
    """One row per call id (copies collapse): user, month, raw duration and rounded minutes."""
    return (calls.select("id", "user_id", month_start("call_date").alias("month"), "duration")
            .dropDuplicates(["id"]))


def distinct_sessions(internet: DataFrame) -> DataFrame:
    """One row per session id, with ``mb_used`` as an exact two-decimal value."""
    return (internet.select("id", "user_id", month_start("session_date").alias("month"),
                            F.col("mb_used").cast("decimal(18,2)").alias("mb"))
            .dropDuplicates(["id"]))


def _usage_totals(calls: DataFrame, messages: DataFrame, internet: DataFrame) -> DataFrame:
    """Monthly usage with the exact decimal megabyte total ``mb``.

    The three logs are deduplicated on id, stacked into one narrow frame and aggregated with
    a single ``groupBy`` (one shuffle, with map-side partial sums, so a heavy line costs no more
    than a light one) instead of three aggregates and three outer joins.
    """
    zero_dec = F.lit(0).cast("decimal(18,2)")
    c = distinct_calls(calls).select("user_id", "month", F.lit(1).alias("calls"),
                                     ceil_units("duration").alias("minutes"), F.lit(0).alias("messages"),
                                     zero_dec.alias("mb"))
    m = (messages.select("id", "user_id", month_start("message_date").alias("month")).dropDuplicates(["id"])
         .select("user_id", "month", F.lit(0).alias("calls"), F.lit(0).cast("bigint").alias("minutes"),
                 F.lit(1).alias("messages"), zero_dec.alias("mb")))
    s = distinct_sessions(internet).select("user_id", "month", F.lit(0).alias("calls"),
                                           F.lit(0).cast("bigint").alias("minutes"), F.lit(0).alias("messages"),
                                           "mb")
    stacked = c.unionByName(m).unionByName(s)
    return stacked.groupBy("user_id", "month").agg(
        F.sum("calls").cast("bigint").alias("calls"), F.sum("minutes").cast("bigint").alias("minutes"),
        F.sum("messages").cast("bigint").alias("messages"), F.sum("mb").alias("mb"))


def monthly_usage(calls: DataFrame, messages: DataFrame, internet: DataFrame) -> DataFrame:
    """Calls, rounded-up minutes, messages and megabytes per user and calendar month.

    Each call is rounded up on its own; zero-length calls count as calls with 0 minutes.  A
    service unused that month gives 0; a month with no activity has no row.  Every usage row
    counts, also rows of unknown users or dated before registration.
    """
    totals = _usage_totals(calls, messages, internet)
    return totals.select("user_id", "month", "calls", "minutes", "messages",
                         F.col("mb").cast("double").alias("mb_used"))


def priced_usage(calls: DataFrame, messages: DataFrame, internet: DataFrame, users: DataFrame,
                 tariffs: DataFrame) -> DataFrame:
    """Monthly usage of known subscribers on a known plan, with the plan's terms and the bill.

    Data overage is rounded up to whole gigabytes once per month, on the exact monthly total.
    """
    usage = _usage_totals(calls, messages, internet)
    subscribers = users.select("user_id", "tariff", "city")
    joined = usage.join(subscribers, "user_id").join(tariffs, F.col("tariff") == F.col("tariff_name"))
    return with_bill(joined).withColumn("mb_used", F.col("mb").cast("double"))


def with_bill(usage: DataFrame) -> DataFrame:
    """Add extra_gb and revenue to monthly usage that has a plan's terms beside it."""
    over_mb = overage(F.col("mb"), F.col("mb_per_month_included").cast("decimal(18,2)"))
    revenue = (F.col("rub_monthly_fee") + overage("minutes", "minutes_included") * F.col("rub_per_minute")
               + overage("messages", "messages_included") * F.col("rub_per_message") + F.col("extra_gb") * F.col("rub_per_gb"))
    return usage.withColumn("extra_gb", F.ceil(over_mb / F.lit(MB_PER_GB)).cast("bigint")).withColumn("revenue", revenue.cast("bigint"))


def best_tariff(calls: DataFrame, messages: DataFrame, internet: DataFrame, users: DataFrame, tariffs: DataFrame) -> DataFrame:
    """For each subscriber with usage, the plan under which all their months together would have cost least.

    Of equally cheap plans their own is kept, else the first by name.  Every month is billed under every plan;
    the price list goes with each row as one value.
    """
    priced = with_bill(_usage_totals(calls, messages, internet).join(users.select("user_id", "tariff"), "user_id")
                       .withColumn("terms", tariffs.agg(F.collect_list(F.struct("*"))).scalar()).select("*", F.inline("terms")))
    costs = priced.groupBy("user_id", "tariff", "tariff_name").agg(F.sum("revenue").alias("cost"), F.count(F.lit(1)).alias("months"))
    own = F.col("tariff_name").eqNullSafe(F.col("tariff"))
    best = costs.groupBy("user_id", "tariff").agg(F.max("months").alias("months"), F.max(F.when(own, F.col("cost"))).alias("current_cost"),
                                                  F.min(F.struct("cost", (~own).alias("other"), "tariff_name")).alias("best"))
    return best.select("user_id", "months", "tariff", "current_cost", F.col("best.tariff_name").alias("best_tariff"),
                       F.col("best.cost").alias("best_cost"), (F.col("current_cost") - F.col("best.cost")).alias("saving"))


def monthly_bill(calls: DataFrame, messages: DataFrame, internet: DataFrame, users: DataFrame,
                 tariffs: DataFrame) -> DataFrame:
    """Monthly revenue per subscriber: plan fee plus priced overage of minutes, messages and
    whole gigabytes.  Users missing from ``users`` or on a plan missing from ``tariffs`` drop out."""
    return priced_usage(calls, messages, internet, users, tariffs).select(*BILL_COLUMNS)


def churn_share(users: DataFrame) -> DataFrame:
    """Subscribers, those with a churn date, and their percentage."""
    return users.agg(F.count(F.lit(1)).alias("users"), F.count("churn_date").alias("churned")).withColumn(
        "churn_pct", 100 * safe_div("churned", "users"))


def _medians(df: DataFrame, by: list[str], measures: list[str]) -> DataFrame:
    """Exact medians of several measures per group, from one quantile pass over the stacked
    measures instead of one pass per measure."""
    pairs = ", ".join(f"'{m}', cast(`{m}` as double)" for m in measures)
    stacked = df.selectExpr(*[f"`{b}`" for b in by], f"stack({len(measures)}, {pairs}) as (_measure, _value)")
    med = group_quantiles(stacked, by + ["_measure"], "_value", {"_median": 0.5})
    return med.groupBy(*by).agg(*[F.max(F.when(F.col("_measure") == m, F.col("_median"))).alias(f"{m}_median")
                                  for m in measures])


def plan_usage_stats(bills: DataFrame) -> DataFrame:
    """Mean, sample standard deviation and exact median of minutes, messages, megabytes and
    revenue per plan and month.

    The bills are kept in the shared folder for the time of the run, as means and medians both read them.
    """
    measures = ["minutes", "messages", "mb_used", "revenue"]
    ensure_checkpoint_dir(bills.sparkSession)
    bills = bills.select("tariff", "month", *measures).checkpoint()
    aggs = [F.count(F.lit(1)).alias("user_months")]
    for m in measures:
        aggs += [F.avg(m).alias(f"{m}_mean"), F.stddev_samp(m).alias(f"{m}_std")]
    stats = bills.groupBy("tariff", "month").agg(*aggs)
    out = join_on(stats, _medians(bills, ["tariff", "month"], measures), ["tariff", "month"], how="left")
    cols = ["tariff", "month", "user_months"]
    for m in measures:
        cols += [f"{m}_mean", f"{m}_std", f"{m}_median"]
    return out.select(*cols)


def revenue_tests(bills: DataFrame, plan_a: str = "smart", plan_b: str = "ultra",
                  city: str = "Москва", alpha: float = 0.05) -> DataFrame:
    """Welch t-tests of monthly revenue per user-month: plan against plan, and one city against
    all others.  Both tests come from a single aggregation over the bills."""
    comparisons = {
        "plan": (F.col("tariff") == plan_a, F.col("tariff") == plan_b),
        "city": (F.col("city") == city, F.col("city") != city),
    }
    return welch_tests(bills, "revenue", comparisons, alpha)


def overage_share(priced: DataFrame) -> DataFrame:
    """Per plan and month: user-months, how many exceed each allowance (strictly), revenue,
    fees and the revenue brought by overage."""
    return priced.groupBy("tariff", "month").agg(
        F.count(F.lit(1)).alias("user_months"),
        F.count_if(F.col("minutes") > F.col("minutes_included")).alias("over_minutes"),
        F.count_if(F.col("messages") > F.col("messages_included")).alias("over_messages"),
        F.count_if(F.col("mb") > F.col("mb_per_month_included")).alias("over_data"),
        F.sum("revenue").cast("bigint").alias("revenue_total"),
        F.sum("rub_monthly_fee").cast("bigint").alias("fee_total"),
    ).withColumn("overage_revenue", F.col("revenue_total") - F.col("fee_total"))


def revenue_by_city_plan(bills: DataFrame) -> DataFrame:
    """Subscribers, user-months and revenue total, mean and exact median per city and plan."""
    stats = bills.groupBy("city", "tariff").agg(
        F.count_distinct("user_id").alias("subscribers"), F.count(F.lit(1)).alias("user_months"),
        F.sum("revenue").cast("bigint").alias("revenue_total"), F.avg("revenue").alias("revenue_mean"))
    med = group_quantiles(bills, ["city", "tariff"], "revenue", {"revenue_median": 0.5})
    return join_on(stats, med, ["city", "tariff"], how="left").select(
        "city", "tariff", "subscribers", "user_months", "revenue_total", "revenue_mean", "revenue_median")


def call_duration_histogram(calls: DataFrame, bins: int = 10) -> DataFrame:
    """Equal-width histogram of single call durations over distinct calls."""
    return histogram(distinct_calls(calls), "duration", bins=bins, count_alias="calls")


def plan_revenue_histogram(bills: DataFrame, bins: int = 20) -> DataFrame:
    """Histogram of monthly revenue per plan, each plan with its own edges."""
    return histogram(bills, "revenue", bins=bins, by=["tariff"], count_alias="user_months")


def active_lines_approx(calls: DataFrame, messages: DataFrame, internet: DataFrame,
                        rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users with any usage per month (HyperLogLog++, relative error ~rsd).

    Every row counts, repeated rows and unknown users included; repeats cannot change a
    distinct count, so no deduplication pass is needed.
    """
    ids = (calls.select("user_id", month_start("call_date").alias("month"))
           .unionByName(messages.select("user_id", month_start("message_date").alias("month")))
           .unionByName(internet.select("user_id", month_start("session_date").alias("month"))))
    return ids.groupBy("month").agg(F.approx_count_distinct("user_id", rsd).alias("active_users"))


def session_size_quantiles(internet: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of session size per month over distinct sessions, from a
    bounded-memory sketch (rank error about 1/accuracy of the month's sessions)."""
    sessions = distinct_sessions(internet).withColumn("mb_used", F.col("mb").cast("double"))
    q = F.percentile_approx("mb_used", [0.5, 0.9, 0.99], accuracy)
    return (sessions.groupBy("month").agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
            .select("month", "sessions", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def top_bills(bills: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest bills of each month (ties by user id) with their position."""
    top = top_n_per_group(bills, ["month"], [("revenue", False), ("user_id", True)], n)
    return top.select("month", "position", "user_id", "tariff", "city", "revenue")


def usage_checks(calls: DataFrame, messages: DataFrame, internet: DataFrame, users: DataFrame) -> DataFrame:
    """Every usage row tagged with the basic rules it breaks: ``table``, ``id``, ``user_id``,
    ``event_date``, ``amount`` and one boolean column per rule (``unknown_user``,
    ``before_reg``, ``after_churn``, ``negative``)."""
    rows = (calls.select(F.lit("calls").alias("table"), "id", "user_id", F.col("call_date").alias("event_date"),
                         F.col("duration").alias("amount"))
            .unionByName(messages.select(F.lit("messages").alias("table"), "id", "user_id",
                                         F.col("message_date").alias("event_date"),
                                         F.lit(None).cast("double").alias("amount")))
            .unionByName(internet.select(F.lit("internet").alias("table"), "id", "user_id",
                                         F.col("session_date").alias("event_date"),
                                         F.col("mb_used").alias("amount"))))
    known = users.select("user_id", "reg_date", "churn_date", F.lit(True).alias("_known"))
    tagged = rows.join(known, "user_id", "left")
    return tagged.select(
        "table", "id", "user_id", "event_date", "amount",
        F.col("_known").isNull().alias("unknown_user"),
        F.coalesce(F.col("event_date") < F.col("reg_date"), F.lit(False)).alias("before_reg"),
        F.coalesce(F.col("event_date") > F.col("churn_date"), F.lit(False)).alias("after_churn"),
        F.coalesce(F.col("amount") < 0, F.lit(False)).alias("negative"))


def usage_validation(calls: DataFrame, messages: DataFrame, internet: DataFrame, users: DataFrame) -> DataFrame:
    """Per usage table: all rows, rows beyond the first per id, and rows breaking each rule.

    Repeats are counted from per-id counts (one shuffle on ``(table, id)`` with partial
    counting), then summed per table."""
    checks = usage_checks(calls, messages, internet, users)
    per_id = checks.groupBy("table", "id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("unknown_user").alias("_u"),
        F.count_if("before_reg").alias("_b"), F.count_if("after_churn").alias("_a"),
        F.count_if("negative").alias("_neg"))
    return per_id.groupBy("table").agg(
        F.sum("_n").cast("bigint").alias("rows"), F.sum(F.col("_n") - 1).cast("bigint").alias("repeated"),
        F.sum("_u").cast("bigint").alias("unknown_user"), F.sum("_b").cast("bigint").alias("before_reg"),
        F.sum("_a").cast("bigint").alias("after_churn"), F.sum("_neg").cast("bigint").alias("negative"))
