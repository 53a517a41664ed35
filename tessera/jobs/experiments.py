"""A/B experiment reports over ``ab_orders`` and ``ab_visitors``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import experiments
from tessera.sources.io import read_table


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "ab_orders"), read_table(spark, root, "ab_visitors")


def experiment_overview(spark: SparkSession, root: str) -> DataFrame:
    """Per test and arm: visitors, orders, buyers, revenue, conversion, dates, balance test."""
    return experiments.experiment_overview(*_inputs(spark, root))


def experiment_cumulative(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative orders, buyers, revenue and visitors per test, arm and date."""
    return experiments.experiment_cumulative(*_inputs(spark, root))


def cumulative_lift(spark: SparkSession, root: str) -> DataFrame:
    """Daily lift of arm B over arm A in cumulative order value and conversion."""
    return experiments.cumulative_lift(experiments.experiment_cumulative(*_inputs(spark, root)))


def anomalous_users(spark: SparkSession, root: str) -> DataFrame:
    """Visitors with too many orders or a very large order, per test."""
    return experiments.anomalous_users(read_table(spark, root, "ab_orders"))


def experiment_report(spark: SparkSession, root: str) -> DataFrame:
    """Uplift, rank-sum p-value and verdict for conversion and order value, raw and cleaned."""
    return experiments.experiment_report(*_inputs(spark, root))


def sample_adequacy(spark: SparkSession, root: str) -> DataFrame:
    """Observed conversion per arm, effect size and whether traffic reaches the needed sample."""
    return experiments.sample_adequacy(*_inputs(spark, root))


def arm_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Buyers seen in both arms and a chi-square check of arm sizes."""
    return experiments.arm_contamination(*_inputs(spark, root))


def experiment_date_check(spark: SparkSession, root: str) -> DataFrame:
    """Date ranges of orders and visitor counts per test, and whether they agree."""
    return experiments.experiment_date_check(*_inputs(spark, root))


def hypothesis_priority(spark: SparkSession, root: str) -> DataFrame:
    """ICE/RICE priorities of the ``hypotheses`` table (id, hypothesis, reach, impact,
    confidence, efforts)."""
    return experiments.hypothesis_priority(spark.read.parquet(f"{root.rstrip('/')}/hypotheses.parquet"))
