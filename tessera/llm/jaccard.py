"""Group documents that share most of their word shingles.

Two documents link when the Jaccard similarity of their sets of five-word shingles is at least
LEAST_SHARED percent.  But for step 2 the search is exact:

1. Documents with equal sets form a class; only the smallest doc_id of a class is compared.
2. A hashed sample of each set shows which documents share much with any other; most do not and drop
   out.  (A document that links keeps 75% of its shingles in another set; that under a fifth of its
   sample is found elsewhere has a chance of about one in 10**8.)
3. The universe of shingles is cut into segments, about one per shingle of a set of the smallest size
   in its band of sizes.  If two sets link, at most a third of the larger number of shingles differ,
   so some of their segments hold equal, non-empty subsets.  Small sets could have all their shingles
   in segments that differ, so their shingles stand for themselves.  Each set may leave out as many
   segments as that bound leaves to spare; it leaves out those with the longest lists.
4. In each list the document that meets the most others is the hub, and each document is compared with
   its most frequent hub.  Lists whose documents are then connected are done.
5. The documents of the other lists are compared in blocks by matrix products, without listing pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.components import connected_components, probable_members
from tessera.llm.texthash import distinct_by_row, mix, shingle_hashes, text_slices, word_hashes
from tessera.session import ensure_checkpoint_dir

LEAST_SHARED = 75
#: Expected shingles in a sample: this many to twice as many.
SAMPLE = 32
#: Bits of a shingle's hash in a sample, and of a signature.  Two that meet only make documents be compared in vain.
SAMPLE_BITS = SIGNATURE_BITS = 48
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1024, 1 << 20
_COLUMNS_AT_ONCE = 2048
#: log2 of the size from which sets are cut into segments; smaller ones are compared by single shingles.
SEGMENTS_FROM = 5


def _shingle_sets(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """(doc_ids, distinct shingles, offsets of the documents in them) of consecutive rows."""
    for row, data, offsets in text_slices(batch.column("text")):
        rows = len(offsets) - 1
        hashes, at = shingle_hashes(*word_hashes(data, offsets))
        yield (batch.column("doc_id").slice(row, rows), *distinct_by_row(hashes, at, rows))


def _summed(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Wrapping sum of each row's values."""
    return np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])[offsets])


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64)))


def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, 128-bit identity and sample of each document's set.

    A sample holds the hashes below a limit that halves as sets double in size.  Sets just above such
    a step also hand out what the next smaller ones count, so that both sides of a link count
    the same hashes.
    """
    for batch in batches:
        for doc_ids, shingles, offsets in _shingle_sets(batch):
            sizes = np.diff(offsets)
            level = np.floor(np.log2(np.maximum(sizes / SAMPLE, 1))).astype(np.int64)
            limit = np.int64(1) << (SAMPLE_BITS - level)
            wider = np.where((level > 0) & (0.75 * sizes < SAMPLE * 2.0 ** level), 2 * limit, limit)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            short = (shingles >> np.uint64(64 - SAMPLE_BITS)).astype(np.int64)
            chosen = short < wider[owner]
            counted = np.bincount(owner[short < limit[owner]], minlength=len(sizes))
            at = np.searchsorted(owner[chosen], np.arange(len(sizes) + 1))
            yield pa.RecordBatch.from_arrays([
                doc_ids, pa.array(sizes), pa.array(_summed(mix(shingles + np.uint64(1)), offsets).view(np.int64)),
                pa.array(_summed(mix(shingles + np.uint64(2)), offsets).view(np.int64)), pa.array(counted), pa.array(limit),
                _lists(short[chosen], at)], ["doc_id", "n_shingles", "set_a", "set_b", "counted", "sample_limit", "sample"])


def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_ids, shingles, offsets in _shingle_sets(batch):
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(np.diff(offsets)), _lists(shingles, offsets)], ["doc_id", "n_shingles", "shingles"])


def segment_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of a set's non-empty segments, and how many of them it may leave out.

    The universe has 2**band segments for sets of 2**band to 2**(band + 1) shingles.  A set that may
    link with one of the next band is cut up by that band's segments too.  Below SEGMENTS_FROM all
    bands are one, with a segment for each shingle.
    """
    for batch in batches:
        lists = batch.column("shingles")
        shingles, offsets = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64), np.concatenate([[0], np.cumsum(batch.column("n_shingles").to_numpy())])
        sizes = np.diff(offsets)
        own_band = np.floor(np.log2(np.maximum(sizes, 1))).astype(np.int64)
        for up in (0, 1):
            used = np.flatnonzero((sizes > 0) & ((up == 0) | (own_band + 1 >= SEGMENTS_FROM) & (4 * sizes >= 3 * 2.0 ** (own_band + 1))))
            chosen = np.isin(np.repeat(np.arange(len(sizes)), sizes), used)
            owner, values = np.repeat(np.arange(len(sizes)), sizes)[chosen], shingles[chosen]
            band = np.where(own_band + up < SEGMENTS_FROM, 0, own_band + up).astype(np.uint64)
            segment = np.where(band[owner] == 0, values, values >> (np.uint64(63) - band[owner]) >> np.uint64(1))
            # Shingles are in ascending order, so a segment's are side by side.
            begins = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(segment.view(np.int64), prepend=-1) != 0))
            subset = np.add.reduceat(mix(values + np.uint64(3)), begins) if len(begins) else values
            signature = mix(subset + mix(segment[begins] * np.uint64(64) + band[owner[begins]])) >> np.uint64(64 - SIGNATURE_BITS)
            at = np.searchsorted(owner[begins], np.append(used, len(sizes)))
            spare = np.diff(at) - (sizes[used] // 3 + 1)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(used)), pa.array(np.full(len(used), up)), pa.array(spare),
                                              _lists(signature, at)], ["doc_id", "up", "spare", "signatures"])


def _candidate_lists(sets: DataFrame) -> DataFrame:
    """(signature, doc_id, others) where others is the length of the signature's list less one."""
    signatures = (sets.mapInArrow(segment_signatures, "doc_id long, up long, spare long, signatures array<bigint>")
                  .select("doc_id", "up", "spare", F.explode("signatures").alias("signature")))
    frequent = signatures.groupBy("signature").agg((F.count(F.lit(1)) - 1).alias("others")).where("others > 0")
    mine = Window.partitionBy("doc_id", "up")
    return (signatures.join(frequent, "signature")
            .withColumn("shared", F.count(F.lit(1)).over(mine)).withColumn("rank", F.row_number().over(mine.orderBy("others", "signature")))
            .where(F.col("rank") <= F.col("shared") - F.col("spare")).select("signature", "doc_id", "others"))


def _links_to_hubs(lists: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between documents and the hub that they meet most often."""
    meets = lists.groupBy("doc_id").agg(F.sum("others").alias("meets"))
    hubs = (lists.join(meets, "doc_id").groupBy("signature").agg(F.max(F.struct("meets", "doc_id")).alias("hub")).select("signature", "hub.*")
            .withColumnRenamed("doc_id", "hub"))
    pairs = (lists.join(hubs, "signature").where("doc_id <> hub").groupBy("doc_id", "hub").agg(F.count(F.lit(1)).alias("times"))
             .groupBy("doc_id").agg(F.max(F.struct("times", "hub")).alias("best")).select(F.col("doc_id").alias("a"), F.col("best.hub").alias("b")))
    of = lambda name: sets.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("shingles").alias(f"set_{name}"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(of("a"), "a").join(of("b"), "b").where(100 * both >= LEAST_SHARED * (F.col("n_a") + F.col("n_b") - both)).select("a", "b")


def block_links(cell: pd.DataFrame) -> pd.DataFrame:
    """Links among the documents of a block pair, reduced to one per document that keep them connected."""
    docs = cell["doc_id"].to_numpy()
    sizes = cell["n_shingles"].to_numpy(np.float64)
    values, rows = np.concatenate(cell["shingles"].tolist()), np.repeat(np.arange(len(docs)), cell["n_shingles"])
    _, column, times = np.unique(values, return_inverse=True, return_counts=True)
    shared = times[column] > 1
    _, column = np.unique(column[shared], return_inverse=True)
    order = np.argsort(column, kind="stable")
    rows, column = rows[shared][order], column[order]
    both = np.zeros((len(docs), len(docs)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS_AT_ONCE):
        part = slice(*np.searchsorted(column, [first, first + _COLUMNS_AT_ONCE]))
        held = np.zeros((len(docs), _COLUMNS_AT_ONCE), np.float32)
        held[rows[part], column[part] - first] = 1
        both += held @ held.T
    linked = 100 * both >= LEAST_SHARED * (sizes[:, None] + sizes[None, :] - both)
    smallest, before = np.arange(len(docs)), None
    while before is None or (smallest != before).any():
        before = smallest
        smallest = np.where(linked, smallest[None, :], len(docs)).min(axis=1).clip(max=smallest)
    follows = smallest != np.arange(len(docs))
    return pd.DataFrame({"a": docs[follows], "b": docs[smallest[follows]]})


def _remaining_links(lists: DataFrame, sets: DataFrame, linked: DataFrame) -> DataFrame:
    """Links within lists that the given links leave in several components.

    Documents that such lists connect form a group.  Its largest component is connected already, so
    only the others' blocks are compared, with each other and with that component's.
    """
    known = connected_components(linked).withColumnRenamed("node", "doc_id")
    placed = lists.select("signature", "doc_id").join(known, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    open_lists = (placed.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("doc_id").alias("first"))
                  .where("low < high").select("signature", "first"))
    near = placed.join(open_lists, "signature").select("doc_id", "component", "first").distinct().checkpoint()
    groups = connected_components(near.select(F.col("doc_id").alias("a"), F.col("first").alias("b"))).select(F.col("node").alias("doc_id"), F.col("component").alias("group"))
    members = near.select("doc_id", "component").distinct().join(groups, "doc_id").join(sets.where(probable_members(near.select("doc_id"))("doc_id")), "doc_id")
    parts = members.groupBy("group", "component").agg(F.count(F.lit(1)).alias("docs"), F.sum("n_shingles").alias("volume"))
    blocks = lambda docs, volume: F.ceil(F.greatest(docs / BLOCK_DOCUMENTS, volume / BLOCK_SHINGLES)).cast("int")
    plan = (parts.groupBy("group").agg(F.max(F.struct("docs", "component", "volume")).alias("main"), F.sum("docs").alias("docs"), F.sum("volume").alias("volume"))
            .select("group", F.col("main.component").alias("main"), blocks(F.col("main.docs"), F.col("main.volume")).alias("main_blocks"),
                    blocks(F.col("docs") - F.col("main.docs"), F.col("volume") - F.col("main.volume")).alias("other_blocks")))
    hashed, is_main = F.xxhash64("doc_id"), F.col("component") == F.col("main")
    block = F.when(is_main, F.col("other_blocks") + F.pmod(hashed, "main_blocks")).otherwise(F.pmod(hashed, "other_blocks"))
    against = F.sequence(F.lit(0), F.col("other_blocks") - 1 + F.when(is_main, 0).otherwise(F.col("main_blocks")))
    cells = (members.join(plan, "group").where("other_blocks > 0").withColumn("block", block).withColumn("against", F.explode(against))
             .select("group", F.least("block", "against").alias("low"), F.greatest("block", "against").alias("high"), "doc_id", "n_shingles", "shingles"))
    return cells.groupBy("group", "low", "high").applyInPandas(block_links, "a long, b long")


def near_copies(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row; component_id is the smallest doc_id that is
    reached by links, the document's own included.

    Words are split at white space, with A-Z lower-cased.  A text of fewer than five words has its
    whole sequence as the only shingle; null texts and those without words have none and link with
    nothing.  Rows with the same doc_id must have the same text; rows where it is null are counted but
    not linked.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    profiles = texts.mapInArrow(profile, "doc_id long, n_shingles long, set_a long, set_b long, counted long, sample_limit long, sample array<bigint>").checkpoint()
    classes = (profiles.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first")))

    sampled = profiles.where("doc_id is not null").select("doc_id", "set_a", "counted", "sample_limit", F.explode("sample").alias("shingle"))
    of_set = F.shiftright("set_a", 32).cast("int")  # 32 bits tell the sets that hold a shingle apart
    elsewhere = sampled.groupBy("shingle").agg(F.min(of_set).alias("low"), F.max(of_set).alias("high")).where("low < high").select("shingle")
    candidates = (sampled.where("shingle < sample_limit").select("doc_id", "shingle").join(elsewhere, "shingle", "left_semi")
                  .groupBy("doc_id").agg(F.count(F.lit(1)).alias("found")).join(profiles.select("doc_id", "counted").distinct(), "doc_id").where("5 * found >= counted")
                  .join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").select("doc_id").checkpoint())
    sets = (texts.where(probable_members(candidates)("doc_id")).join(candidates, "doc_id", "left_semi")
            .mapInArrow(full_sets, "doc_id long, n_shingles long, shingles array<bigint>").checkpoint())
    if not sets.groupBy("doc_id").count().where("count > 1").isEmpty():
        sets = sets.dropDuplicates(["doc_id"]).checkpoint()

    lists = _candidate_lists(sets).checkpoint()
    to_hubs = _links_to_hubs(lists, sets).checkpoint()
    links = to_hubs.unionByName(_remaining_links(lists, sets, to_hubs))
    components = connected_components(links).withColumnRenamed("node", "first")
    reached = classes.join(components, "first", "left").select("set_a", "set_b", F.coalesce("component", "first").alias("reached"))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("reached", "doc_id"))
    return profiles.join(reached, ["set_a", "set_b"], "left").select("doc_id", "n_shingles", own.alias("component_id"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """The documents with one, that of the smallest doc_id, left of each group of near copies.

    doc_id may repeat or be null.  Rows with equal doc_id and text are one document, of which one row
    stays; a document without doc_id stays only if all its copies have none either.
    """
    key = F.xxhash64("doc_id", "text")
    groups = near_copies(docs.select(key.alias("doc_id"), "text")).select(F.col("doc_id").alias("key"), "component_id")
    named = docs.select(key.alias("key"), "doc_id").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("rows"))
    placed = groups.distinct().join(named, "key").checkpoint()
    kept = placed.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"].alias("kept"))
    extra = placed.join(kept, "component_id").where("key <> kept").select("key").checkpoint()
    perhaps = probable_members(extra.unionByName(placed.where("rows > 1").select("key")))("key")
    marked = docs.select(F.struct("*").alias("row"), key.alias("key")).withColumn("perhaps", F.coalesce(perhaps, F.lit(False)))
    checked = marked.where("perhaps").join(extra, "key", "left_anti").dropDuplicates(["key"])
    return marked.where("not perhaps").select("row.*").unionByName(checked.select("row.*"))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each of the ``documents`` belongs to."""
    return near_copies(spark.read.parquet(f"{root}/documents.parquet"))
