"""Mix sources to target weights.

Every document gets a hash-random position.  Inside a source the positions are cut into cells of
a few thousand documents; prefix sums of the cells' word counts show in which cell the source's
budget runs out, and only that cell is sorted.  A source that holds most of the corpus is thus
never sorted in one task, and texts are not shuffled unless they lie in the cell of the cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.words import WORD, random_position, word_count
from tessera.session import ensure_checkpoint_dir

WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
CELL_DOCUMENTS = 4096
#: Numbers of so many sources at most (a name and a few numbers each) are sent to the documents.
BROADCAST_SOURCES = 50_000


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` (words) to a table of (source, source_size) with one row per source.

    Sources in code-point order, null last, take the weights in turn and share the sum of all
    sizes.  A target stops at ``max_epochs`` times its source's size; the excess is shared again
    by weight.  That is the level L with sum(min(weight * L, cap)) = total: if sources are
    filled in the order of cap / weight, L is the highest level met on the way.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1
    weighted = (sources.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
                .withColumn("_cap", F.col("source_size") * float(max_epochs)))
    filled = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before, onward = filled.rowsBetween(Window.unboundedPreceding, -1), filled.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    level = weighted.withColumn("_level", left / F.sum("_weight").over(onward))
    return (level.withColumn("target", F.least("_cap", F.col("_weight") * F.max("_level").over(whole)))
            .drop("_weight", "_cap", "_level"))


def sized(docs: DataFrame, seed: int = 0) -> DataFrame:
    """(source, key, place, size, row): each document's words and random position; row holds all columns."""
    # A join key without nulls: an unnamed source differs from every name.
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    return docs.select("source", key.alias("key"), random_position("doc_id", seed=seed).alias("place"),
                       word_count("text").alias("size"), F.struct(*docs.columns).alias("row"))


def _with_source(rows: DataFrame, sources: DataFrame, count: int) -> DataFrame:
    """Join the numbers of each row's source to it.

    Dealt by source, the rows of a large one would meet in one task, so the numbers of the largest sources
    are sent to the rows.  Only rows of sources beyond the BROADCAST_SOURCES largest are dealt by source.
    """
    if count <= BROADCAST_SOURCES:
        return rows.join(F.broadcast(sources), "key")
    largest = sources.orderBy(F.col("docs").desc(), "key").limit(BROADCAST_SOURCES)
    small = rows.join(F.broadcast(largest.select("key")), "key", "left_anti")
    return rows.join(F.broadcast(largest), "key").unionByName(small.join(sources, "key"))


def mix(documents: DataFrame, counted: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """How many words of each document the mix takes: adds ``source_size``, ``target`` and
    ``taken`` (words, repeats counted) to the sized documents.

    ``counted`` has the source, key, place and size of the same documents; keeping it in a narrow
    table saves counting words again for the totals.  A source takes whole epochs while its
    target allows; the rest comes from its documents in random order, the last of them cut at
    the budget, so the taken words of a source are its target rounded.  Null texts have size 0, null
    sources form one source, an empty table gives an empty result.  Rows that are equal in
    doc_id share a position; which of them is cut does not change any sum.
    """
    totals = counted.groupBy("source", "key").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    targets = source_targets(totals, weights, max_epochs)
    budget, cell = F.round("target").cast("long"), F.floor(F.col("place") * F.ceil(F.col("docs") / CELL_DOCUMENTS))
    targets = (targets.drop("source").withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0))
               .withColumn("rest", budget - F.col("epochs") * F.col("source_size"))).checkpoint()
    sources = targets.count()

    cells = (_with_source(counted.select("key", "place", "size"), targets, sources)
             .groupBy("key", cell.alias("cell")).agg(F.sum("size").alias("words")))
    until = F.sum("words").over(Window.partitionBy("key").orderBy("cell"))
    cut = (cells.withColumn("until", until).join(targets.select("key", "rest"), "key").where(F.col("until") >= F.col("rest"))
           .groupBy("key").agg(F.min(F.struct("cell", (F.col("until") - F.col("words")).alias("before"))).alias("cut")))

    plan = targets.join(cut, "key", "left").checkpoint()
    placed = _with_source(documents.drop("source"), plan, sources).withColumn("cell", cell)
    whole = F.col("epochs") * F.col("size")
    outside = (placed.where(~F.col("cell").eqNullSafe(F.col("cut.cell")))
               .withColumn("taken", whole + F.when(F.col("cell") < F.col("cut.cell"), F.col("size")).otherwise(0)))
    within = Window.partitionBy("key").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("rest") - F.col("cut.before") - F.coalesce(F.sum("size").over(within), F.lit(0))
    at_cut = (placed.where(F.col("cell") == F.col("cut.cell"))
              .withColumn("taken", whole + F.greatest(F.lit(0), F.least("size", left))))
    kept = [c for c in documents.columns if c not in ("source", "key", "place")]
    return outside.unionByName(at_cut).select(*kept, "source_size", "target", "taken")


def _counted(documents: DataFrame, *more: str) -> DataFrame:
    ensure_checkpoint_dir(documents.sparkSession)
    return documents.select("source", "key", "place", "size", *more).checkpoint()


def first_words(text: Column | str, count: Column | str) -> Column:
    """The text up to the end of its ``count``-th word."""
    pieces = F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    return F.array_join(F.slice(pieces, F.lit(1), F.col(count).cast("int") if isinstance(count, str) else count), "")


def mixed_documents(docs: DataFrame, seed: int = 0, **options) -> DataFrame:
    """The mix itself, with the columns of ``docs``: a document repeated in several epochs has
    as many rows, and the one at a source's budget is cut after the last word that fits."""
    documents = sized(docs, seed)
    planned = mix(documents, _counted(documents), **options)
    copies = F.ceil(F.col("taken") / F.col("size")).cast("int")
    rows = (planned.where(F.col("taken") > 0)
            .withColumn("epoch", F.explode(F.sequence(F.lit(1), copies))))
    words = F.least(F.col("size"), F.col("taken") - (F.col("epoch") - 1) * F.col("size")).cast("int")
    text = F.when(words < F.col("size"), first_words("row.text", words)).otherwise(F.col("row.text"))
    return rows.select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix by weight takes from each document of ``documents``."""
    counted = _counted(sized(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "source")), "row.doc_id")
    return mix(counted, counted).select("doc_id", "size", "source_size", "target", "taken")
