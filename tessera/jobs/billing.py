"""Billing reports over ``calls``, ``messages``, ``internet``, ``users`` and ``tariffs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import billing
from tessera.session import run_dir
from tessera.sources.io import read_table, write_table


def _usage(spark: SparkSession, root: str):
    return (read_table(spark, root, "calls"), read_table(spark, root, "messages"),
            read_table(spark, root, "internet"))


def _bills(spark: SparkSession, root: str) -> DataFrame:
    return billing.monthly_bill(*_usage(spark, root), read_table(spark, root, "users"),
                                read_table(spark, root, "tariffs"))


def monthly_usage(spark: SparkSession, root: str) -> DataFrame:
    """Calls, minutes, messages and megabytes per subscriber and month."""
    return billing.monthly_usage(*_usage(spark, root))


def monthly_bill(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The user-month bill table, written by month; a rerun replaces the previous output."""
    return write_table(_bills(spark, root), out or run_dir(spark, "monthly-bill"), partition_by=["month"])


def best_tariff(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The cheapest plan for each subscriber's real usage, written as a table of recommendations."""
    found = billing.best_tariff(*_usage(spark, root), read_table(spark, root, "users"), read_table(spark, root, "tariffs"))
    return write_table(found, out or run_dir(spark, "best-tariff"))


def churn_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of subscribers with a churn date."""
    return billing.churn_share(read_table(spark, root, "users"))


def plan_usage_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean, std and median of usage and revenue per plan and month."""
    return billing.plan_usage_stats(_bills(spark, root))


def revenue_tests(spark: SparkSession, root: str) -> DataFrame:
    """Welch tests of monthly revenue: plan against plan, Moscow against other cities."""
    return billing.revenue_tests(_bills(spark, root))


def overage_share(spark: SparkSession, root: str) -> DataFrame:
    """User-months over each allowance and overage revenue per plan and month."""
    return billing.overage_share(billing.priced_usage(*_usage(spark, root), read_table(spark, root, "users"),
                                                      read_table(spark, root, "tariffs")))


def revenue_by_city_plan(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers and revenue statistics per city and plan."""
    return billing.revenue_by_city_plan(_bills(spark, root))


def call_duration_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of single call durations."""
    return billing.call_duration_histogram(read_table(spark, root, "calls"))


def plan_revenue_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of monthly revenue per plan."""
    return billing.plan_revenue_histogram(_bills(spark, root))


def active_lines_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate active subscribers per month."""
    return billing.active_lines_approx(*_usage(spark, root))


def session_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate session size percentiles per month."""
    return billing.session_size_quantiles(read_table(spark, root, "internet"))


def top_bills(spark: SparkSession, root: str) -> DataFrame:
    """Ten highest bills per month."""
    return billing.top_bills(_bills(spark, root))


def usage_validation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rule violation counts per usage table; rows of unknown users go to quarantine.

    Each run adds ``<out>/quarantine/run_id=<run>`` and ``<out>/counts/run_id=<run>``.
    """
    run = run_dir(spark, "usage-validation")
    out, run_id = out or run, run.rsplit("/", 1)[-1]
    calls, messages, internet = _usage(spark, root)
    users = read_table(spark, root, "users")
    write_table(billing.usage_checks(calls, messages, internet, users).where("unknown_user"), f"{out}/quarantine/run_id={run_id}")
    return write_table(billing.usage_validation(calls, messages, internet, users), f"{out}/counts/run_id={run_id}")
