"""Borrower survey: repair, impute, deduplicate and categorise, then default rates by segment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.scalar import band_values, classify_keywords, not_in, safe_div
from tessera.operators.aggregates import global_positions, rate_by_segment
from tessera.operators.cleaning import fill_group_median
from tessera.operators.profiling import null_counts

RAW_COLUMNS = ["children", "days_employed", "dob_years", "education", "education_id", "family_status",
               "family_status_id", "gender", "income_type", "debt", "total_income", "purpose"]

#: Income bands: inclusive upper bound of each band in ascending order; above the last is 'A'.
INCOME_BANDS = [(30000, "E"), (50000, "D"), (200000, "C"), (1000000, "B")]
INCOME_TOP_BAND = "A"

#: Loan purpose classes: case-sensitive stems in priority order and the class they give.
PURPOSE_RULES = [
    (["автом"], "операции с автомобилем"),
    (["жил", "недвиж"], "операции с недвижимостью"),
    (["свад"], "проведение свадьбы"),
    (["образов"], "получение образования"),
]

#: Placeholder values of ``children`` that are data-entry errors.
BAD_CHILDREN = [-1, 20]

DEFAULT_DIMENSIONS = ["children", "family_status", "total_income_category", "purpose_category"]


def clean_borrowers(raw: DataFrame) -> DataFrame:
    """Repair, impute, deduplicate and categorise the survey, in this order:

    1. null income becomes the median income of the same income type;
    2. tenure (``days_employed``) becomes its absolute value;
    3. rows with a placeholder number of children are dropped;
    4. null tenure becomes the median tenure of its income type over the remaining rows;
    5. income is truncated toward zero to an integer;
    6. education is lower-cased;
    7. exact duplicate rows keep one copy;

    then the income band and the purpose class are added.
    """
    df = raw.select(*RAW_COLUMNS)
    df = fill_group_median(df, "total_income", ["income_type"])
    df = df.withColumn("days_employed", F.abs("days_employed"))
    df = df.where(not_in("children", BAD_CHILDREN))
    df = fill_group_median(df, "days_employed", ["income_type"])
    df = df.withColumn("total_income", F.col("total_income").cast("bigint"))
    df = df.withColumn("education", F.lower("education"))
    df = df.distinct()
    return df.withColumns({
        "total_income_category": band_values("total_income", INCOME_BANDS, INCOME_TOP_BAND),
        "purpose_category": classify_keywords("purpose", PURPOSE_RULES),
    })


def default_rates(clean: DataFrame, dimensions=DEFAULT_DIMENSIONS) -> DataFrame:
    """Borrowers, defaulters and default rate for every non-null value of each dimension."""
    rates = rate_by_segment(clean, dimensions, "debt")
    return rates.select("dimension", "value", F.col("rows").alias("borrowers"),
                        F.col("hits").alias("defaulters"), F.col("rate").alias("default_rate"))


def borrower_duplicates(raw: DataFrame) -> DataFrame:
    """Rows, repeated rows as stored, and repeated rows after lower-casing education (all
    twelve columns compared, nulls equal).  Both distinct counts come from one aggregation
    over the stored and the lower-cased form stacked together."""
    df = raw.select(*RAW_COLUMNS)
    lowered = df.withColumn("education", F.lower("education"))
    both = df.withColumn("_form", F.lit("raw")).unionByName(lowered.withColumn("_form", F.lit("lower")))
    per_row = both.groupBy("_form", *RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_form = per_row.groupBy("_form").agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct"))
    return per_form.agg(
        F.max(F.when(F.col("_form") == "raw", F.col("rows"))).cast("bigint").alias("rows"),
        F.max(F.when(F.col("_form") == "raw", F.col("rows") - F.col("distinct"))).cast("bigint").alias("dup_raw"),
        F.max(F.when(F.col("_form") == "lower", F.col("rows") - F.col("distinct"))).cast("bigint").alias("dup_lower"))


def purpose_frequencies(raw: DataFrame) -> DataFrame:
    """Frequency of each exact purpose text, its share of non-null purposes, and its rank
    (most frequent first, ties by text in binary order)."""
    counts = raw.where(F.col("purpose").isNotNull()).groupBy("purpose").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows")).scalar()
    shared = counts.select("purpose", "rows", safe_div(F.col("rows"), total).alias("share"))
    return global_positions(shared, [F.col("rows").desc(), F.col("purpose").asc()], position="rank")


def borrower_null_counts(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Nulls per raw column before and after cleaning, with both row counts."""
    before = null_counts(raw.select(*RAW_COLUMNS)).select("column", F.col("nulls").alias("raw_nulls"),
                                                          F.col("rows").alias("raw_rows"))
    after = null_counts(clean.select(*RAW_COLUMNS)).select("column", F.col("nulls").alias("clean_nulls"),
                                                           F.col("rows").alias("clean_rows"))
    return before.join(after, "column").select("column", "raw_nulls", "clean_nulls", "raw_rows", "clean_rows")
