"""Video game reports over ``games``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import games
from tessera.session import run_dir
from tessera.sources.io import read_table, write_table


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "games")


def _clean(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    # File order: the file, then the row's position inside it.
    order = F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    return games.clean_games(raw.withColumn("_file_order", order), "_file_order")


def clean_games(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One cleaned row per title, platform and year, written for later reports (a rerun replaces them)."""
    return write_table(_clean(spark, root), out or run_dir(spark, "games"))


def releases_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Distinct titles released per year; a title on several platforms counts once."""
    return games.releases_per_year(_clean(spark, root))


def platform_trends(spark: SparkSession, root: str) -> DataFrame:
    """Yearly sales of the five best-selling platforms, over all years and over 2014-2016."""
    return games.platform_trends(_clean(spark, root))


def platform_lifespan(spark: SparkSession, root: str) -> DataFrame:
    """First and last release year of each platform, its span and the mean span."""
    return games.platform_lifespan(_clean(spark, root))


def review_effect(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of critic and user scores with sales, overall and per platform, 2014-2016."""
    return games.review_effect(_clean(spark, root))


def sales_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per-release sales summaries by platform and by genre, 2014-2016."""
    return games.sales_distribution(_clean(spark, root))


def regional_profile(spark: SparkSession, root: str) -> DataFrame:
    """Top five platforms and genres per region with their share of regional sales."""
    return games.regional_profile(_clean(spark, root))


def rating_sales(spark: SparkSession, root: str) -> DataFrame:
    """Regional sales by age rating, unknown ratings included."""
    return games.rating_sales(_clean(spark, root))


def score_tests(spark: SparkSession, root: str) -> DataFrame:
    """Welch tests of user scores: Xbox One against PC, Action against Sports."""
    return games.score_tests(_clean(spark, root))


def games_null_impact(spark: SparkSession, root: str) -> DataFrame:
    """Regional sales held by raw rows without a release year."""
    return games.games_null_impact(_raw(spark, root))


def games_null_share(spark: SparkSession, root: str) -> DataFrame:
    """Percent missing per column of the raw games table, for columns with gaps."""
    return games.games_null_share(_raw(spark, root))


def platform_year_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Total sales with a row per year and a column per leading platform."""
    return games.platform_year_pivot(_clean(spark, root))


def repeated_releases(spark: SparkSession, root: str) -> DataFrame:
    """Every copy of a repeated release, for inspection."""
    return games.repeated_releases(_raw(spark, root))
