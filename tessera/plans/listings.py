"""Apartment listings: cleaning with ordered rules, derived features, price drivers, time to
sell, locality rankings and distance curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.scalar import (encode_ordinal, normalize_locality, position_class,
                                      round_half_even, safe_div, weekday_monday0)
from tessera.operators.aggregates import corr_with, pearson
from tessera.operators.cleaning import Rule, apply_rules, fill_by_ratio, repair_scale, rule_attrition, rule_medians
from tessera.operators.correlation import corr_matrix
from tessera.operators.keys import join_on
from tessera.operators.profiling import box_stats, null_counts, pair_density
from tessera.operators.ranking import group_quantiles

RAW_COLUMNS = ["total_images", "last_price", "total_area", "first_day_exposition", "rooms", "ceiling_height",
               "floors_total", "living_area", "floor", "is_apartment", "studio", "open_plan", "kitchen_area",
               "balcony", "locality_name", "airports_nearest", "cityCenters_nearest", "parks_around3000",
               "parks_nearest", "ponds_around3000", "ponds_nearest", "days_exposition"]
NUMERIC_COLUMNS = ["total_images", "last_price", "total_area", "rooms", "ceiling_height", "floors_total",
                   "living_area", "floor", "kitchen_area", "balcony", "airports_nearest", "cityCenters_nearest",
                   "parks_around3000", "parks_nearest", "ponds_around3000", "ponds_nearest", "days_exposition"]
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"

#: The nine ordered cleaning rules: column, bounds (inclusive), median fill first, nulls kept.
RULES = [
    Rule("ceiling_height", 2.4, 4, fill=True),
    Rule("total_images", None, 20, fill=True),
    Rule("last_price", 800_000, 50_000_000, fill=True),
    Rule("total_area", 23, 260),
    Rule("rooms", None, 6),
    Rule("floors_total", None, 27, fill=True),
    Rule("living_area", 12, 180, fill=True),
    Rule("kitchen_area", 5, 38, fill=True),
    Rule("days_exposition", None, 1095, keep_null=True),
]

#: Floor classes: first floor, last floor, anything else -- and their codes.
FLOOR_FIRST, FLOOR_LAST, FLOOR_OTHER = "первый", "последний", "другой"
FLOOR_CODES = {FLOOR_FIRST: 1, FLOOR_LAST: 2, FLOOR_OTHER: 3}
CITY = "Санкт-Петербург"
PRICE_FEATURES = ["total_area", "living_area", "kitchen_area", "rooms", "floor_code", "center_km", "weekday",
                  "month", "year"]


def prepare_listings(raw: DataFrame) -> DataFrame:
    """Fills and repairs that precede the rules: balcony 0 and apartment flag false when
    missing, the listing date parsed, living area from the area ratio, the locality name
    cleaned, and a slipped decimal point in the ceiling height repaired once."""
    df = raw.select(*RAW_COLUMNS).fillna({"balcony": 0.0, "is_apartment": False})
    df = df.withColumn("first_day_exposition", F.to_timestamp_ntz("first_day_exposition", F.lit(TIMESTAMP_FORMAT)))
    df = fill_by_ratio(df, "living_area", "total_area")
    df = df.withColumn("locality_name", normalize_locality("locality_name", fold_capital=False))
    return df.withColumn("ceiling_height", repair_scale("ceiling_height", 9, 10))


def clean_listings(raw: DataFrame) -> DataFrame:
    """The analysis set: :func:`prepare_listings`, then the nine ordered rules of ``RULES``."""
    return apply_rules(prepare_listings(raw), RULES)


def listing_rule_attrition(raw: DataFrame) -> DataFrame:
    """Rows entering and leaving each of the nine rules, and the loss as a share of the raw rows."""
    prepared = prepare_listings(raw)
    return rule_attrition(prepared, RULES, rule_medians(prepared, RULES))


def clean_with_attrition(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """:func:`clean_listings` and :func:`listing_rule_attrition` with the medians searched once."""
    prepared = prepare_listings(raw)
    medians = rule_medians(prepared, RULES)
    return apply_rules(prepared, RULES, medians), rule_attrition(prepared, RULES, medians)


def with_features(clean: DataFrame) -> DataFrame:
    """The cleaned rows plus price per m², calendar parts, floor class and code, and distance
    from the centre in whole kilometres (half to even; unknown distance becomes 0)."""
    floor_type = position_class("floor", "floors_total", FLOOR_FIRST, FLOOR_LAST, FLOOR_OTHER)
    return clean.withColumns({
        "price_per_m2": safe_div("last_price", "total_area"),
        "weekday": weekday_monday0("first_day_exposition"),
        "month": F.month("first_day_exposition"),
        "year": F.year("first_day_exposition"),
        "floor_type": floor_type,
        "center_km": F.coalesce(round_half_even(F.col("cityCenters_nearest") / 1000, 0), F.lit(0.0)).cast("bigint"),
    }).withColumn("floor_code", encode_ordinal("floor_type", FLOOR_CODES).cast("int"))


def listing_features(clean: DataFrame) -> DataFrame:
    return with_features(clean).select("last_price", "total_area", "floor", "floors_total", "cityCenters_nearest",
                                       "price_per_m2", "weekday", "month", "year", "floor_type", "floor_code",
                                       "center_km")


def time_to_sell(clean: DataFrame) -> DataFrame:
    """Count, min, max, exact median and mean of days listed, overall (year null) and per year."""
    listed = (clean.where(F.col("days_exposition").isNotNull())
              .select(F.year("first_day_exposition").alias("year"), "days_exposition"))
    stats = [F.count(F.lit(1)).alias("n"), F.min("days_exposition").alias("min"),
             F.max("days_exposition").alias("max"), F.avg("days_exposition").alias("mean")]
    per_year = listed.groupBy("year").agg(*stats)
    med_year = group_quantiles(listed, ["year"], "days_exposition", {"median": 0.5})
    overall = listed.agg(*stats).withColumn("year", F.lit(None).cast("int"))
    med_all = group_quantiles(listed, [], "days_exposition", {"median": 0.5}).withColumn("year", F.lit(None).cast("int"))
    out = join_on(per_year.unionByName(overall), med_year.unionByName(med_all), ["year"], how="left")
    return out.select("year", "n", "min", "max", "median", "mean")


def price_drivers(featured: DataFrame) -> DataFrame:
    """Pearson r of the listing price with nine features, one scan."""
    return corr_with(featured, "last_price", PRICE_FEATURES)


def price_by_calendar(featured: DataFrame) -> DataFrame:
    """Listings, exact median and mean price by weekday, month and year listed; mean area by year."""
    stacked = featured.selectExpr("last_price", "total_area",
                                  "stack(3, 'weekday', weekday, 'month', month, 'year', year) as (dimension, value)")
    stats = stacked.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("listings"), F.avg("last_price").alias("price_mean"),
        F.avg(F.when(F.col("dimension") == "year", F.col("total_area"))).alias("area_mean"))
    med = group_quantiles(stacked, ["dimension", "value"], "last_price", {"price_median": 0.5})
    return join_on(stats, med, ["dimension", "value"], how="left").select(
        "dimension", "value", "listings", "price_median", "price_mean", "area_mean")


def locality_ranking(featured: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` localities with most listings (ties by name), their mean price per m² and the
    order of those ``k`` by that price."""
    per = (featured.where(F.col("locality_name").isNotNull()).groupBy("locality_name")
           .agg(F.count(F.lit(1)).alias("listings"), F.avg("price_per_m2").alias("price_per_m2_mean")))
    top = per.orderBy(F.desc("listings"), F.asc("locality_name")).limit(k)
    # At most k rows remain: a single-partition window over them is bounded.
    top = top.withColumn("count_rank", F.row_number().over(Window.orderBy(F.desc("listings"), F.asc("locality_name"))))
    return top.withColumn("price_rank", F.row_number().over(
        Window.orderBy(F.desc_nulls_last("price_per_m2_mean"), F.asc("locality_name"))))


def distance_curve(featured: DataFrame, city: str = CITY) -> DataFrame:
    """Per whole kilometre from the centre (above 0) in one city: listings, mean and exact median
    price per m², the share of first- and last-floor listings, and the correlation of price per
    m² with the distance over all those listings."""
    rows = featured.where((F.col("locality_name") == city) & (F.col("center_km") > 0))
    per_km = rows.groupBy("center_km").agg(
        F.count(F.lit(1)).alias("listings"), F.avg("price_per_m2").alias("price_per_m2_mean"),
        safe_div(F.count_if(F.col("floor_type") == FLOOR_FIRST), F.count(F.lit(1))).alias("first_share"),
        safe_div(F.count_if(F.col("floor_type") == FLOOR_LAST), F.count(F.lit(1))).alias("last_share"))
    med = group_quantiles(rows, ["center_km"], "price_per_m2", {"price_per_m2_median": 0.5})
    # A one-row aggregate, attached to every kilometre as a scalar subquery.
    r = rows.agg(pearson("price_per_m2", "cityCenters_nearest")).scalar()
    out = join_on(per_km, med, ["center_km"], how="left").withColumn("r_distance", r)
    return out.select("center_km", "listings", "price_per_m2_mean", "price_per_m2_median", "first_share",
                      "last_share", "r_distance")


def locality_names(raw: DataFrame) -> DataFrame:
    """Distinct normalised settlement names, with the raw spellings and listings behind each."""
    named = raw.where(F.col("locality_name").isNotNull()).select(
        "locality_name", normalize_locality("locality_name").alias("_norm"))
    return named.groupBy(F.col("_norm").alias("locality_name")).agg(
        F.count_distinct("locality_name").alias("spellings"), F.count(F.lit(1)).alias("listings"))


QUANTILE_COLUMNS = ["last_price", "total_area", "ceiling_height", "days_exposition"]
QUANTILE_PROBS = [0.0012, 0.01, 0.5, 0.99, 0.9988]


def listing_quantiles(raw: DataFrame, cols=QUANTILE_COLUMNS, probs=QUANTILE_PROBS) -> DataFrame:
    """Exact interpolated quantiles of several raw columns, one row per column and probability."""
    pairs = ", ".join(f"'{c}', cast({c} as double)" for c in cols)
    stacked = raw.selectExpr(f"stack({len(cols)}, {pairs}) as (column, value)")
    aliases = {f"_q{i}": p for i, p in enumerate(probs)}
    wide = group_quantiles(stacked, ["column"], "value", aliases, count_alias="n")
    cells = ", ".join(f"{p!r}D, _q{i}" for i, p in enumerate(probs))
    return wide.selectExpr("column", "n", f"stack({len(probs)}, {cells}) as (prob, value)").select(
        "column", "prob", "n", "value")


def price_box_stats(clean: DataFrame) -> DataFrame:
    """Box-plot numbers of cleaned prices by room count."""
    return box_stats(clean, "last_price", by=["rooms"]).select(
        "rooms", "n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "outliers")


def listing_pair_density(raw: DataFrame, bins: int = 20) -> DataFrame:
    """Grid counts behind the price scatter plots: area and centre distance against price."""
    return pair_density(raw, [("total_area", "last_price"), ("cityCenters_nearest", "last_price")], bins=bins,
                        count_alias="listings")


def listing_corr_matrix(raw: DataFrame) -> DataFrame:
    """Pearson r for every pair of numeric raw columns, nulls dropped pair by pair."""
    return corr_matrix(raw, NUMERIC_COLUMNS)


def locality_mean_correlation(featured: DataFrame) -> DataFrame:
    """Correlation, across localities, of the mean price with the mean area and with the mean
    distance from the centre."""
    means = (featured.where(F.col("locality_name").isNotNull()).groupBy("locality_name")
             .agg(F.avg("last_price").alias("price"), F.avg("total_area").alias("total_area"),
                  F.avg("cityCenters_nearest").alias("cityCenters_nearest")))
    out = corr_with(means, "price", ["total_area", "cityCenters_nearest"])
    return out.select("feature", F.col("pairs").alias("localities"), "r")


def listing_profile(raw: DataFrame) -> DataFrame:
    """Non-null count, null count (NaN included), rows and percent missing for every raw column."""
    counts = null_counts(raw.select(*RAW_COLUMNS))
    return counts.select("column", "non_null", "nulls", "rows", (100 * safe_div("nulls", "rows")).alias("null_pct"))


def listing_price_check(raw: DataFrame) -> DataFrame:
    """Every listing with the market value that comparable ones suggest, and whether its price is far outside theirs.

    Comparable are listings in the same settlement with as many rooms and as many kilometres from the centre;
    missing values are equal.  Far outside means over one and a half times the middle half's range beyond it.
    A listing without an area is nobody's comparable and has no estimate.
    """
    alike = ["locality_name", "rooms", "center_km"]
    priced = raw.select(normalize_locality("locality_name").alias("locality_name"), F.bround(F.col("cityCenters_nearest") / 1000).cast("bigint").alias("center_km"),
                        "rooms", "total_area", "last_price", F.when(F.col("total_area") > 0, F.col("last_price") / F.col("total_area")).alias("price_per_m2"))
    usual = group_quantiles(priced, alike, "price_per_m2", {"low": 0.25, "middle": 0.5, "high": 0.75}, count_alias="comparables")
    price, reach = F.col("price_per_m2"), 1.5 * (F.col("high") - F.col("low"))
    known = lambda value: F.when(price.isNotNull(), value)
    return join_on(priced, usual, alike, "left").select(
        "locality_name", "center_km", "rooms", "total_area", "last_price", "price_per_m2", known(F.col("comparables")).alias("comparables"),
        known(F.col("total_area") * F.col("middle")).alias("market_value"),
        known((price < F.col("low") - reach) | (price > F.col("high") + reach)).alias("suspicious"))
