"""Book catalogue reports and the catalogue extract.

Inputs are the catalogue's own tables: ``books`` (``book_id, author, publisher, num_pages,
publication_date``), ``ratings`` (``book_id, username, rating``; a repeated row is a separate
rating) and ``reviews`` (``book_id, username, review_id``).  Every report is a grouped
aggregate; "the best" row is a top-1 taken from the per-group table (one row per author or
publisher), so nothing is ordered over the raw ratings.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.scalar import round_half_up
from tessera.operators.relational import top_k
from tessera.sources.io import write_table

#: Key columns of the catalogue tables, used by the extract's checks.
CATALOGUE_KEYS = {"books": ["book_id"], "authors": ["author"], "publishers": ["publisher"],
                  "ratings": None, "reviews": ["review_id"]}


def books_since(books: DataFrame, since: dt.date = dt.date(2000, 1, 1)) -> DataFrame:
    """Distinct books published on or after ``since``."""
    return (books.where(F.col("publication_date") >= F.lit(since))
            .agg(F.count_distinct("book_id").alias("books")))


def book_scores(books: DataFrame, ratings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per book: reviews (0 when none), ratings and the mean rating (null when none).  Both
    sides are aggregated per book before the joins, so each join is one row per book."""
    per_rating = ratings.groupBy("book_id").agg(F.count(F.lit(1)).alias("ratings"),
                                                F.avg("rating").alias("rating_mean"))
    per_review = reviews.groupBy("book_id").agg(F.count(F.lit(1)).alias("reviews"))
    out = books.select("book_id").distinct().join(per_review, "book_id", "left").join(per_rating, "book_id", "left")
    return out.select("book_id", F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"),
                      F.coalesce("ratings", F.lit(0)).cast("bigint").alias("ratings"), "rating_mean")


def top_publisher(books: DataFrame, min_pages: int = 50) -> DataFrame:
    """The publisher with the most distinct books of more than ``min_pages`` pages (ties: the
    publisher name ascending)."""
    per = (books.where(F.col("num_pages") > min_pages).groupBy("publisher")
           .agg(F.count_distinct("book_id").alias("books")))
    return top_k(per, [("books", False), ("publisher", True)], 1).select("publisher", "books")


def top_author(books: DataFrame, ratings: DataFrame, min_ratings: int = 50) -> DataFrame:
    """The author with the best mean rating, pooling every rating of the author's books that
    have at least ``min_ratings`` ratings (ties: the author ascending); no row if none
    qualifies."""
    per_book = ratings.groupBy("book_id").agg(F.count(F.lit(1)).alias("_n"), F.count("rating").alias("_c"),
                                              F.sum("rating").alias("_s"))
    kept = per_book.where(F.col("_n") >= min_ratings).join(books.select("book_id", "author").distinct(), "book_id")
    per_author = kept.groupBy("author").agg(F.sum("_n").cast("bigint").alias("ratings"), F.sum("_c").alias("_c"),
                                            F.sum("_s").alias("_s"))
    # The mean is over non-null ratings, as ``avg`` would pool them.
    per_author = per_author.select("author", F.try_divide(F.col("_s"), F.col("_c")).cast("double").alias("rating_mean"),
                                   "ratings")
    return top_k(per_author, [("rating_mean", False), ("author", True)], 1).select("author", "rating_mean", "ratings")


def active_rater_reviews(ratings: DataFrame, reviews: DataFrame, min_ratings: int = 48) -> DataFrame:
    """Mean number of reviews of users with more than ``min_ratings`` ratings who wrote at least
    one review, rounded half away from zero, and how many such users there are."""
    active = (ratings.where(F.col("username").isNotNull()).groupBy("username")
              .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > min_ratings).select("username"))
    per_user = reviews.groupBy("username").agg(F.count(F.lit(1)).alias("_reviews"))
    joined = active.join(per_user, "username")
    return joined.agg(F.count(F.lit(1)).alias("raters"),
                      round_half_up(F.avg("_reviews")).cast("bigint").alias("mean_reviews"))


def catalogue_summary(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str] | None] = CATALOGUE_KEYS
                      ) -> DataFrame:
    """Per catalogue table: rows, and whether its key is unique (null for keyless tables)."""
    parts = []
    for name, df in tables.items():
        key = keys.get(name)
        if key:
            stats = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                F.coalesce(F.max("_n") <= 1, F.lit(True)).alias("key_unique"))
        else:
            stats = df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.lit(None).cast("boolean").alias("key_unique"))
        parts.append(stats.withColumn("table", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table", "rows", "key_unique")


def extract_catalogue(tables: Mapping[str, DataFrame], lake: str) -> DataFrame:
    """Write every catalogue table to ``<lake>/<table>`` (a rerun replaces it) and return the
    summary of what the lake now holds, read back from the written files."""
    spark = next(iter(tables.values())).sparkSession
    for name, df in tables.items():
        write_table(df, f"{lake}/{name}")
    return catalogue_summary({name: spark.read.parquet(f"{lake}/{name}") for name in tables})
