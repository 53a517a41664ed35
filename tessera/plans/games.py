"""Video game releases: cleaning, release trends, platform lifespans, regional profiles and
score tests.  Most reports look at the current period, 2014 to 2016."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.scalar import safe_div
from tessera.operators.keys import join_on
from tessera.operators.aggregates import complete_pairs, entity_lifespan, pearson, pivot_wide
from tessera.operators.cleaning import first_per_key
from tessera.operators.profiling import describe, null_impact, null_share
from tessera.operators.relational import top_n_per_group
from tessera.operators.stats import welch_tests

CURRENT_PERIOD = (2014, 2016)
REGIONS = {"na": "na_sales", "eu": "eu_sales", "jp": "jp_sales"}
RAW_MEASURES = ["NA_sales", "EU_sales", "JP_sales", "Other_sales"]
CLEAN_COLUMNS = ["name", "platform", "year_of_release", "genre", "na_sales", "eu_sales", "jp_sales",
                 "other_sales", "critic_score", "user_score", "rating", "total_sales"]


def clean_games(raw: DataFrame, file_order: Column | str) -> DataFrame:
    """One row per title, platform and year with total sales.

    In order: drop rows without a year; the score ``tbd`` becomes null; a null or ``RP`` rating
    becomes ``unknown``; drop rows without a genre; lower-case the column names; the user score
    becomes a number; add total sales; lower-case name and platform; keep the first row of each
    (name, platform, year) in ``file_order`` (null names compare equal).
    """
    df = raw.withColumn("_order", F.col(file_order) if isinstance(file_order, str) else file_order)
    df = df.where(F.col("Year_of_Release").isNotNull())
    df = df.withColumn("User_Score", F.when(F.col("User_Score") == "tbd", F.lit(None)).otherwise(F.col("User_Score")))
    df = df.withColumn("Rating", F.when(F.col("Rating").isNull() | (F.col("Rating") == "RP"), F.lit("unknown"))
                       .otherwise(F.col("Rating")))
    df = df.where(F.col("Genre").isNotNull())
    df = df.toDF(*[c.lower() for c in df.columns])
    df = df.withColumn("user_score", F.col("user_score").cast("double"))
    df = df.withColumn("total_sales", F.col("na_sales") + F.col("eu_sales") + F.col("jp_sales") + F.col("other_sales"))
    df = df.withColumn("name", F.lower("name")).withColumn("platform", F.lower("platform"))
    df = df.withColumn("year_of_release", F.col("year_of_release").cast("bigint"))
    first = first_per_key(df.select(*CLEAN_COLUMNS, "_order"), ["name", "platform", "year_of_release"], "_order")
    return first.select(*CLEAN_COLUMNS)


def in_period(games: DataFrame, period: tuple[int, int] = CURRENT_PERIOD) -> DataFrame:
    return games.where(F.col("year_of_release").between(*period))


def releases_per_year(games: DataFrame) -> DataFrame:
    """Distinct titles per year: a title on several platforms counts once."""
    return games.groupBy("year_of_release").agg(F.count_distinct("name").alias("releases"))


def _ranked_platforms(games: DataFrame, scope_cols: Sequence[str], n: int) -> DataFrame:
    totals = games.groupBy(*scope_cols, "platform").agg(F.sum("total_sales").alias("_sales"))
    return top_n_per_group(totals, scope_cols, [("_sales", False), ("platform", True)], n,
                           position="platform_rank")


def platform_trends(games: DataFrame, n: int = 5, period: tuple[int, int] = CURRENT_PERIOD) -> DataFrame:
    """Yearly sales of the ``n`` best-selling platforms, over all years and over the period."""
    label = f"{period[0]}-{period[1]}"
    scoped = (games.withColumn("scope", F.lit("all"))
              .unionByName(in_period(games, period).withColumn("scope", F.lit(label))))
    top = _ranked_platforms(scoped, ["scope"], n).select("scope", "platform", "platform_rank")
    yearly = scoped.groupBy("scope", "platform", "year_of_release").agg(F.sum("total_sales").alias("total_sales"))
    # The kept platforms are at most n per scope: a bounded broadcast.
    return yearly.join(F.broadcast(top), ["scope", "platform"]).select(
        "scope", "platform", "platform_rank", "year_of_release", "total_sales")


def platform_lifespan(games: DataFrame) -> DataFrame:
    """First and last release year per platform, the span in years, and the mean span."""
    spans = entity_lifespan(games, "platform", "year_of_release")
    return spans.select("platform", F.col("first").alias("first_year"), F.col("last").alias("last_year"),
                        F.col("span").cast("bigint").alias("span_years"), "mean_span")


def review_effect(games: DataFrame, period: tuple[int, int] = CURRENT_PERIOD) -> DataFrame:
    """Pearson r of critic and user scores with total sales, overall ('all') and per platform."""
    scores = ", ".join(f"'{s}', {s}" for s in ("critic_score", "user_score"))
    stacked = in_period(games, period).selectExpr("platform", "total_sales",
                                                  f"stack(2, {scores}) as (score, score_value)")
    stats = [complete_pairs("score_value", "total_sales").alias("pairs"),
             pearson("score_value", "total_sales").alias("r")]
    per_platform = stacked.groupBy("platform", "score").agg(*stats)
    overall = stacked.groupBy("score").agg(*stats).withColumn("platform", F.lit("all"))
    return per_platform.unionByName(overall).select("platform", "score", "pairs", "r")


def sales_distribution(games: DataFrame, period: tuple[int, int] = CURRENT_PERIOD) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of per-release total sales, by platform
    and by genre."""
    stacked = in_period(games, period).selectExpr(
        "total_sales", "stack(2, 'platform', platform, 'genre', genre) as (dimension, value)")
    return describe(stacked, "total_sales", by=["dimension", "value"])


def regional_profile(games: DataFrame, n: int = 5, period: tuple[int, int] = CURRENT_PERIOD) -> DataFrame:
    """Top ``n`` platforms and genres of each region with their share of the region's sales in
    the period (shares are taken before the cut)."""
    regions = ", ".join(f"'{r}', {c}" for r, c in REGIONS.items())
    by_region = in_period(games, period).selectExpr("platform", "genre",
                                                    f"stack({len(REGIONS)}, {regions}) as (region, sales)")
    stacked = by_region.selectExpr("region", "sales",
                                   "stack(2, 'platform', platform, 'genre', genre) as (dimension, value)")
    sums = stacked.groupBy("region", "dimension", "value").agg(F.sum("sales").alias("sales"))
    totals = by_region.groupBy("region").agg(F.sum("sales").alias("_total"))
    ranked = top_n_per_group(sums, ["region", "dimension"], [("sales", False), ("value", True)], n, position="rank")
    # One row per region: a bounded broadcast.
    out = ranked.join(F.broadcast(totals), "region")
    return out.select("region", "dimension", "value", "rank", "sales", safe_div("sales", "_total").alias("share"))


def rating_sales(games: DataFrame, period: tuple[int, int] = CURRENT_PERIOD) -> DataFrame:
    """Regional sales by age rating in the period, ``unknown`` included."""
    return in_period(games, period).groupBy("rating").agg(
        *[F.sum(c).alias(c) for c in ("na_sales", "eu_sales", "jp_sales")])


def score_tests(games: DataFrame, period: tuple[int, int] = CURRENT_PERIOD,
                platforms: tuple[str, str] = ("xone", "pc"), genres: tuple[str, str] = ("Action", "Sports"),
                alpha: float = 0.05) -> DataFrame:
    """Welch tests of user scores: two platforms, and two genres (labels as cleaned)."""
    scored = in_period(games, period).where(F.col("user_score").isNotNull())
    comparisons = {
        "platform": (F.col("platform") == platforms[0], F.col("platform") == platforms[1]),
        "genre": (F.col("genre") == genres[0], F.col("genre") == genres[1]),
    }
    return welch_tests(scored, "user_score", comparisons, alpha)


def games_null_impact(raw: DataFrame) -> DataFrame:
    """Regional sales held by raw rows without a release year, per region."""
    return null_impact(raw, "Year_of_Release", RAW_MEASURES)


def games_null_share(raw: DataFrame) -> DataFrame:
    """Percent missing per raw column, for columns with gaps (the text 'tbd' is a value)."""
    return null_share(raw).select("column", "nulls", "null_pct")


def leading_platforms(games: DataFrame, n: int = 5) -> list[str]:
    """The ``n`` platforms with the highest total sales (ties by name) -- at most ``n`` names
    reach the driver."""
    totals = games.groupBy("platform").agg(F.sum("total_sales").alias("_s"))
    return [r["platform"] for r in totals.orderBy(F.desc("_s"), F.asc("platform")).limit(n).collect()]


def platform_year_pivot(games: DataFrame, n: int = 5) -> DataFrame:
    """Total sales with a row per year and a ``p_<platform>`` column per leading platform."""
    names = leading_platforms(games, n)
    return pivot_wide(games, ["year_of_release"], "platform", names, "total_sales", prefix="p_")


def repeated_releases(games: DataFrame) -> DataFrame:
    """Every row of a release that is listed more than once, with how often; letter case is ignored."""
    rows = games.where(F.col("Year_of_Release").isNotNull() & F.col("Genre").isNotNull()).select(
        F.lower("Name").alias("name"), F.lower("Platform").alias("platform"), F.col("Year_of_Release").cast("bigint").alias("year_of_release"),
        F.col("Genre").alias("genre"), (F.col("NA_sales") + F.col("EU_sales") + F.col("JP_sales") + F.col("Other_sales")).alias("total_sales"))
    keys = ["name", "platform", "year_of_release"]
    repeated = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    return join_on(rows, repeated, keys).select("name", "platform", "year_of_release", "genre", "total_sales", "copies")
