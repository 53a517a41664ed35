"""Marketing and market reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import market
from tessera.session import run_dir
from tessera.sources.io import read_table, write_table


def acquisition_cost(spark: SparkSession, root: str) -> DataFrame:
    """What a new user costs by marketing channel and month."""
    return market.acquisition_cost(read_table(spark, root, "app_log"))


def market_structure(spark: SparkSession, root: str) -> DataFrame:
    """Venue counts, shares and median bills by district and category."""
    return market.market_structure(read_table(spark, root, "places"))


def marketing_payback(spark: SparkSession, root: str) -> DataFrame:
    """Whether and when each marketing channel earns back its spending."""
    return market.marketing_payback(read_table(spark, root, "app_log"))


def returning_customers(spark: SparkSession, root: str) -> DataFrame:
    """New, returning and refunded customers by week, written as a mart of its own and read from there."""
    mart = market.returning_customers(read_table(spark, root, "orders"), read_table(spark, root, "lineitem"))
    return write_table(mart, run_dir(spark, "returning-customers"))
