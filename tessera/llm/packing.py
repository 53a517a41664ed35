"""Pack documents into padded batches with the least padding.

A global histogram of lengths is reduced to a few thousand steps.  Dynamic programming over it
chooses the bucket boundaries that minimise padding, then each bucket is cut into batches that
hold a fixed budget of padded tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.words import random_position, word_count
from tessera.session import ensure_checkpoint_dir

BUCKETS = 16
TOKEN_BUDGET = 16_384
CELL_DOCUMENTS = 32_768
#: Lengths below 2**STEP_BITS have a histogram step each, longer ones share steps of under 0.2%
#: of their length, so the histogram has at most a few hundred rows for each doubling.
STEP_BITS = 10


def length_histogram(lengths: DataFrame) -> DataFrame:
    """(longest, count) of each histogram step of the column ``length``."""
    shift = F.greatest(F.length(F.bin("length")) - STEP_BITS, F.lit(0))
    step = F.expr(f"shiftright(length, greatest(length(bin(length)) - {STEP_BITS}, 0))")
    return (lengths.groupBy(shift.alias("shift"), step.alias("step"))
            .agg(F.max("length").alias("longest"), F.count(F.lit(1)).alias("count")).select("longest", "count"))


def best_boundaries(longest: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets with the least total padded length.

    best[j] is the least padded length of the first j steps; a further bucket that ends at step j
    and begins after step i costs longest[j] for every document between them.
    """
    order = np.argsort(longest)
    longest, until = longest[order].astype(np.float64), np.concatenate([[0], np.cumsum(counts[order])]).astype(np.float64)
    steps = len(longest)
    best = np.full(steps + 1, np.inf)
    best[0] = 0
    begins = []
    for _ in range(min(buckets, steps)):
        begin, following = np.zeros(steps + 1, np.int64), np.full(steps + 1, np.inf)
        following[0] = 0
        for j in range(1, steps + 1):
            cost = best[:j] + longest[j - 1] * (until[j] - until[:j])
            begin[j] = np.argmin(cost)
            following[j] = cost[begin[j]]
        best = following
        begins.append(begin)
    boundaries, j = [], steps
    for begin in reversed(begins):
        if j:
            boundaries.append(int(longest[j - 1]))
            j = begin[j]
    return boundaries[::-1]


def pack(docs: DataFrame, length: Column, buckets: int = BUCKETS, token_budget: int = TOKEN_BUDGET, seed: int = 0,
         keep: Sequence[str] = ()) -> DataFrame:
    """One row per document: ``doc_id``, its ``length``, ``bucket``, ``padded_length``, ``batch``
    and ``slot``, and the columns ``keep``.

    A batch holds token_budget // padded_length documents of its bucket, or one that is longer
    than the budget by itself; only the last batch of a bucket may be short.  Documents are dealt
    in hash-random order.  Empty and null texts have length 0 and lie in the first bucket;
    repeated rows get a slot each; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    lengths = docs.select("doc_id", length.cast("long").alias("length"), *keep).checkpoint()
    histogram = length_histogram(lengths).toPandas()
    boundaries = best_boundaries(histogram["longest"].to_numpy(np.int64), histogram["count"].to_numpy(np.int64), buckets) or [0]
    held = np.bincount(np.searchsorted(boundaries, histogram["longest"]), histogram["count"], len(boundaries))

    def per_bucket(values) -> Column:
        return F.element_at(F.array(*[F.lit(int(v)) for v in values]), F.col("bucket") + 1)

    upper = F.array(*[F.lit(b) for b in boundaries])
    placed = (lengths.withColumn("bucket", F.size(F.filter(upper, lambda b: b < F.col("length"))))
              .withColumn("place", random_position("doc_id", "length", seed=seed))
              .withColumn("cell", F.floor(F.col("place") * per_bucket(np.ceil(held / CELL_DOCUMENTS)))))
    before = Window.partitionBy("bucket").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (placed.groupBy("bucket", "cell").agg(F.count(F.lit(1)).alias("count"))
             .select("bucket", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))
    inside = F.row_number().over(Window.partitionBy("bucket", "cell").orderBy("place", "doc_id")) - 1
    capacity = per_bucket([max(1, token_budget // max(b, 1)) for b in boundaries])
    return (placed.withColumn("inside", inside).join(cells, ["bucket", "cell"])
            .withColumn("position", F.col("offset") + F.col("inside"))
            .select("doc_id", "length", "bucket", per_bucket(boundaries).alias("padded_length"),
                    F.floor(F.col("position") / capacity).alias("batch"), F.pmod("position", capacity).alias("slot"), *keep))


def length_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Batches of all ``documents`` by number of words."""
    return pack(spark.read.parquet(f"{root}/documents.parquet"), word_count("text"))
