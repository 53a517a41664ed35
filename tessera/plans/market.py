"""Marketing costs and payback, returning customers, and the structure of the catering market."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.scalar import safe_div
from tessera.operators.keys import join_on
from tessera.operators.ranking import group_quantiles


def _first_visits(app_log: DataFrame) -> DataFrame:
    """``user_id, event_ts, channel`` of every user's first visit (ties: the lowest record)."""
    return (app_log.where((F.col("record_type") == "session") & F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.min(F.struct("event_ts", "record_id", "channel")).alias("visit"))
            .select("user_id", "visit.event_ts", "visit.channel"))


def _costs(app_log: DataFrame) -> DataFrame:
    return app_log.where(F.col("record_type") == "cost").groupBy("record_id").agg(
        *[F.first(c).alias(c) for c in ("channel", "event_ts", "amount")])


def acquisition_cost(app_log: DataFrame) -> DataFrame:
    """Spending, new users and cost per new user by channel and month.

    A user is new in the month of their first visit and counts for the channel of that visit (of
    visits at the same moment, the one with the lowest record).  Months with spending or new users have a
    row; the cost per user is null without new users.
    """
    month = F.trunc("event_ts", "month").alias("month")
    new = _first_visits(app_log).groupBy("channel", month).agg(F.count(F.lit(1)).alias("new_users"))
    spent = _costs(app_log).groupBy("channel", month).agg(F.sum("amount").alias("spent"))
    both = join_on(new, spent, ["channel", "month"], how="left").unionByName(
        join_on(spent, new, ["channel", "month"], how="left_anti").withColumn("new_users", F.lit(0)))
    return both.select("channel", "month", F.coalesce("spent", F.lit(0.0)).alias("spent"), "new_users", safe_div("spent", "new_users").alias("cost_per_user"))


def market_structure(places: DataFrame) -> DataFrame:
    """Venues by district and category: number, share of the district, chains, and the median bill.

    Categories are compared without letter case and outer spaces.  A venue's bill is the middle of its
    range, or the end that is known; the median leaves out venues without a bill.
    """
    keys = ["area", "category"]
    middle = F.coalesce((F.col("bill_from") + F.col("bill_to")) / 2, F.col("bill_from").cast("double"), F.col("bill_to").cast("double"))
    venues = places.where(F.col("kind") == "venue").dropDuplicates(["place_id"]).select(
        "area", F.lower(F.trim("category")).alias("category"), "is_chain", middle.alias("bill"))
    counts = venues.groupBy(*keys).agg(F.count(F.lit(1)).alias("venues"), F.count_if("is_chain").alias("chains"))
    shares = counts.withColumn("area_share", F.col("venues") / F.sum("venues").over(Window.partitionBy("area")))
    return join_on(shares, group_quantiles(venues, keys, "bill", {"median_bill": 0.5}), keys, how="left").select(
        *keys, "venues", "area_share", "chains", "median_bill")


def marketing_payback(app_log: DataFrame, ages: int = 14) -> DataFrame:
    """Revenue per user by days since the first visit, against what a user of the channel cost.

    Only users whose first visit is old enough to have reached the last age take part, with the spending up
    to the same day, so every age compares the same users.  A channel has paid off where ``roi`` reaches 1.
    """
    last_visit = app_log.where(F.col("record_type") == "session").agg(F.max(F.to_date("event_ts"))).scalar()
    old_enough = F.to_date("event_ts") <= F.date_sub(last_visit, ages - 1)
    first = _first_visits(app_log).where(old_enough)
    orders = app_log.where(F.col("record_type") == "order").dropDuplicates(["record_id"]).select(
        "user_id", F.col("event_ts").alias("order_ts"), "amount")
    earned = (first.join(orders, "user_id").where(F.col("order_ts") >= F.col("event_ts"))
              .groupBy("channel", F.date_diff("order_ts", "event_ts").alias("age")).agg(F.sum("amount").alias("earned")))
    users = first.groupBy("channel").agg(F.count(F.lit(1)).alias("users")).withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(ages - 1))))
    spent = _costs(app_log).where(old_enough).groupBy("channel").agg(F.sum("amount").alias("spent"))
    so_far = Window.partitionBy("channel").orderBy("age")
    by_age = join_on(join_on(users, earned, ["channel", "age"], how="left"), spent, ["channel"], how="left")
    return (by_age.withColumn("revenue", F.coalesce(F.sum("earned").over(so_far), F.lit(0.0)))
            .withColumn("ltv", F.col("revenue") / F.col("users"))
            .withColumn("cac", F.coalesce("spent", F.lit(0.0)) / F.col("users"))
            .select("channel", "age", "users", "revenue", "ltv", "cac", safe_div("ltv", "cac").alias("roi")))


def returning_customers(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Weekly customers and revenue, split into new and returning ones, and customers who returned goods.

    A customer is new in the week of their first order.  Orders come down to one row per customer and week
    before weeks are compared.
    """
    returned = lines.where(F.col("l_returnflag") == "R").select(F.col("l_orderkey").alias("o_orderkey")).distinct()
    weekly = (orders.where(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull())
              .join(returned.withColumn("returned", F.lit(True)), "o_orderkey", "left")
              .groupBy("o_custkey", F.trunc("o_orderdate", "week").alias("week_start"))
              .agg(F.sum("o_totalprice").alias("revenue"), F.count("returned").alias("returned")))
    new = F.col("week_start") == F.min("week_start").over(Window.partitionBy("o_custkey"))

    def revenue(of: Column) -> Column:
        return F.coalesce(F.sum(F.when(of, F.col("revenue"))), F.lit(0.0))
    return weekly.withColumn("new", new).groupBy("week_start").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if("new").alias("new_customers"),
        F.count_if(~F.col("new")).alias("returning_customers"), F.count_if(F.col("returned") > 0).alias("refunded_customers"),
        revenue(F.col("new")).alias("new_revenue"), revenue(~F.col("new")).alias("returning_revenue"))
