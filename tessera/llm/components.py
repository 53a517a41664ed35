"""Connected components, and a compact test of membership in a large set of ids."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir

#: Size of the membership bitmap; 8 MB whatever the number of ids.
BITMAP_BITS = 1 << 26
_BLOCK_BITS = 32_768  # what bitmap_construct_agg fills
#: Pairs in a partition of the component search, so that small graphs are not spread over many tasks.
PARTITION_PAIRS = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for the nodes of the edges (a, b); component is its smallest node.

    Alternates two steps until nothing changes: each node tells its larger neighbours about its
    smallest one, then its smaller neighbours.  The number of rounds grows with the logarithm of the
    longest path.  The smallest neighbour is an aggregate joined back, so a node with very many
    neighbours is combined before the shuffle and its rows are split among tasks.
    """
    ensure_checkpoint_dir(edges.sparkSession)

    def smallest(pairs: DataFrame, partitions: int) -> DataFrame:
        return pairs.join(pairs.groupBy("u").agg(F.min("v").alias("m")), "u").withColumn("m", F.least("u", "m")).coalesce(partitions)

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first())

    pairs = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct().checkpoint()
    before, now = None, state(pairs)
    while now != before:
        partitions = 1 + now[0] // PARTITION_PAIRS
        pairs = pairs.coalesce(partitions)
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = smallest(both, partitions).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = (smallest(larger, partitions).select(F.inline(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))))
                 .where("u > v").distinct().coalesce(partitions).checkpoint())
        before, now = now, state(pairs)
    return (pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))


def probable_members(ids: DataFrame) -> Callable[[Column | str], Column]:
    """A test that is true for every id in the one column of ``ids`` and for few others.

    It saves shuffling rows that an exact join on the id would drop anyway; the join must follow.
    Past some ten million ids more and more others pass.
    """
    def bit(of: Column | str) -> Column:
        return F.pmod(F.xxhash64(of), F.lit(BITMAP_BITS))

    set_bits = ids.select(bit(ids.columns[0]).alias("bit"))
    blocks = (set_bits.groupBy(F.floor(F.col("bit") / _BLOCK_BITS).alias("block"))
              .agg(F.bitmap_construct_agg(F.pmod("bit", F.lit(_BLOCK_BITS))).alias("bits")).collect())
    bitmap = np.zeros((BITMAP_BITS // _BLOCK_BITS, _BLOCK_BITS // 8), np.uint8)
    for row in blocks:
        bitmap[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    shared = ids.sparkSession.sparkContext.broadcast(bitmap.reshape(-1))

    @F.arrow_udf("boolean")
    def is_set(bits: pa.Array) -> pa.Array:
        at = bits.to_numpy(zero_copy_only=False)
        return pa.array((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return lambda of: is_set(bit(of))
