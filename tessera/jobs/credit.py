"""Borrower survey reports over ``borrowers``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import credit
from tessera.session import run_dir
from tessera.sources.io import read_table, write_table


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "borrowers")


def clean_borrowers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The cleaned, categorised borrower table, written for later reports (a rerun replaces it)."""
    return write_table(credit.clean_borrowers(_raw(spark, root)), out or run_dir(spark, "borrowers"))


def default_rates(spark: SparkSession, root: str) -> DataFrame:
    """Default rates by children, family status, income band and purpose class."""
    return credit.default_rates(credit.clean_borrowers(_raw(spark, root)))


def borrower_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Repeated survey rows as stored and after lower-casing education."""
    return credit.borrower_duplicates(_raw(spark, root))


def purpose_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Frequencies of the raw loan purpose texts."""
    return credit.purpose_frequencies(_raw(spark, root))


def borrower_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Nulls per column before and after cleaning."""
    raw = _raw(spark, root)
    return credit.borrower_null_counts(raw, credit.clean_borrowers(raw))
