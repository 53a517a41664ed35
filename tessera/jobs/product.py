"""Product analytics jobs over the ``events`` log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import product
from tessera.session import run_dir
from tessera.sources.io import is_written, read_table


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "events")


def active_users(spark: SparkSession, root: str) -> DataFrame:
    """Daily, weekly and monthly active users."""
    return product.active_users(_events(spark, root))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Retention of each daily cohort over its first seven days."""
    return product.cohort_retention(_events(spark, root))


def cohort_ltv(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative purchase revenue per cohort member by day of age."""
    return product.cohort_ltv(_events(spark, root))


def funnel(spark: SparkSession, root: str) -> DataFrame:
    """Users reaching view, click, signup and purchase in order."""
    return product.funnel(_events(spark, root))


def daily_users_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct users per day and event type."""
    return product.daily_users_approx(_events(spark, root))


def summarise_new_days(events: DataFrame, store: str) -> DataFrame:
    """Bring the daily user sketches at ``store`` up to date and return them.

    Only events from the last stored day on are read, since that day may have been incomplete; its sketch and
    those of later days are replaced.
    """
    spark = events.sparkSession
    if is_written(spark, store):
        last = spark.read.parquet(store).agg(F.max("event_date")).first()[0]
        events = events.where(F.col("ts") >= F.lit(last).cast("timestamp_ntz")) if last else events
    product.daily_audience(events).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(store)
    return spark.read.schema("sketch binary, event_date date").parquet(store)


def audience_reach(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Different users in every range of days, from stored daily summaries."""
    return product.audience_reach(summarise_new_days(_events(spark, root), store or run_dir(spark, "daily-audience")))
