"""Apartment listing reports over ``listings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import listings
from tessera.session import run_dir
from tessera.sources.io import read_table, write_table


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listings")


def _featured(spark: SparkSession, root: str) -> DataFrame:
    return listings.with_features(listings.clean_listings(_raw(spark, root)))


def clean_listings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Listings after the fills, repairs and the nine ordered filter rules.

    They are written to ``<out>/listings``, and the rows that each rule lost to ``<out>/rule_attrition``.
    """
    out = out or run_dir(spark, "listings")
    clean, attrition = listings.clean_with_attrition(_raw(spark, root))
    write_table(attrition, f"{out}/rule_attrition")
    return write_table(clean, f"{out}/listings")


def listing_price_check(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Market value of every listing; those with odd prices are also written to ``<out>/for_review``."""
    out = out or run_dir(spark, "listing-prices")
    checked = write_table(listings.listing_price_check(_raw(spark, root)), f"{out}/checked")
    write_table(checked.where("suspicious"), f"{out}/for_review")
    return checked


def listing_rule_attrition(spark: SparkSession, root: str) -> DataFrame:
    """Rows kept and lost by each listing filter rule."""
    return listings.listing_rule_attrition(_raw(spark, root))


def listing_features(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned listings with price per square metre, calendar parts, floor class and distance."""
    return listings.listing_features(listings.clean_listings(_raw(spark, root)))


def time_to_sell(spark: SparkSession, root: str) -> DataFrame:
    """Count, min, max, median and mean days listed, overall and by year."""
    return listings.time_to_sell(listings.clean_listings(_raw(spark, root)))


def price_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of listing price with nine features."""
    return listings.price_drivers(_featured(spark, root))


def price_by_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Median and mean price by weekday, month and year; area and count by year."""
    return listings.price_by_calendar(_featured(spark, root))


def locality_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The ten localities with most listings and their price per square metre."""
    return listings.locality_ranking(_featured(spark, root))


def distance_curve(spark: SparkSession, root: str) -> DataFrame:
    """Price per square metre by kilometre from the centre, with its correlation and floor mix."""
    return listings.distance_curve(_featured(spark, root))


def locality_names(spark: SparkSession, root: str) -> DataFrame:
    """Normalised settlement names with their raw spellings and listing counts."""
    return listings.locality_names(_raw(spark, root))


def listing_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact quantiles of raw price, area, ceiling height and days listed."""
    return listings.listing_quantiles(_raw(spark, root))


def price_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot numbers of cleaned prices by room count."""
    return listings.price_box_stats(listings.clean_listings(_raw(spark, root)))


def listing_pair_density(spark: SparkSession, root: str) -> DataFrame:
    """Grid counts of area and centre distance against price."""
    return listings.listing_pair_density(_raw(spark, root))


def listing_corr_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of every pair of numeric raw listing columns."""
    return listings.listing_corr_matrix(_raw(spark, root))


def locality_mean_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of locality mean price with mean area and centre distance."""
    return listings.locality_mean_correlation(_featured(spark, root))


def listing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Non-null count, null count and percent missing per raw listing column."""
    return listings.listing_profile(_raw(spark, root))
