"""Exact nearest neighbours of binary codes in Hamming distance.

A code is cut into segments of eight bits, each with an index from value to codes.  If no segment of
a code is within r bits of the query's, the codes are at least segments * (r + 1) bits apart.  So the
radius of the segment search grows from 0 until that bound passes the distance of the k-th
neighbour found; then no unseen code can be as near.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEIGHBOURS = 10
SHARD_CODES = 8192
QUERY_BLOCK = 4096

_BITS = np.array([bin(v).count("1") for v in range(256)], np.uint8)
#: The 256 values in order of their number of bits, and where each number begins.
_BY_BITS = np.argsort(_BITS, kind="stable")
_BEGINS = np.searchsorted(_BITS[_BY_BITS], np.arange(10))


def sign_code(vector: Column | str) -> Column:
    """One bit per dimension, set where the value is positive; null for a null vector or value."""
    @F.arrow_udf("binary")
    def encode(vectors: pa.Array) -> pa.Array:
        return pa.array([None if v is None or None in v else np.packbits(np.array(v) > 0).tobytes() for v in vectors.to_pylist()], pa.binary())
    return encode(vector)


def search(ids: np.ndarray, codes: np.ndarray, queries: np.ndarray, own_ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query (ids, distances) of its k nearest codes, ties by id, its own id left out."""
    segments = codes.shape[1]
    members = [np.argsort(codes[:, s], kind="stable") for s in range(segments)]
    begins = [np.searchsorted(codes[m, s], np.arange(257)) for s, m in enumerate(members)]
    for query, own in zip(queries, own_ids):
        seen, found, distances = np.zeros(len(codes), bool), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for radius in range(9):
            hits = [members[s][begins[s][v]:begins[s][v + 1]] for s in range(segments)
                    for v in (_BY_BITS[_BEGINS[radius]:_BEGINS[radius + 1]] ^ query[s])]
            new = np.unique(np.concatenate(hits))
            new = new[~seen[new]]
            seen[new] = True
            new = new[ids[new] != own]
            found = np.concatenate([found, new])
            distances = np.concatenate([distances, _BITS[codes[new] ^ query].sum(axis=1, dtype=np.int64)])
            if len(found) >= k and np.partition(distances, k - 1)[k - 1] < segments * (radius + 1):
                break
        best = np.lexsort((ids[found], distances))[:k]
        yield ids[found[best]], distances[best]


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, seed: int = 0) -> DataFrame:
    """(query_id, rank, neighbour_id, distance) for every query; both tables have id and code.

    All codes have the same length, an id has one code, and repeated rows count once.  Rows with a null id or code are neither queries nor
    neighbours; a query never finds rows of its own id; with fewer than k other codes it gets all of
    them.  Codes lie in shards by hash; each query searches every shard, and the k best of each
    are merged.
    """
    def dealt(df: DataFrame) -> DataFrame:
        return df.select("id", "code").where(F.col("id").isNotNull() & F.col("code").isNotNull())

    codes, queries = dealt(codes), dealt(queries)
    shards, blocks = max(1, -(-codes.count() // SHARD_CODES)), max(1, -(-queries.count() // QUERY_BLOCK))
    mixed = F.xxhash64(F.lit(seed), "id")
    cells = (codes.withColumn("is_query", F.lit(False)).withColumn("shard", F.pmod(mixed, F.lit(shards)))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .unionByName(queries.withColumn("is_query", F.lit(True)).withColumn("block", F.pmod(mixed, F.lit(blocks)).cast("int"))
                          .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<bigint>")))))

    def search_cell(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.drop_duplicates(["is_query", "id", "code"])  # repeated rows have the same shard and block
        asked, held = cell[cell["is_query"]], cell[~cell["is_query"]]
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "neighbour_id": [], "distance": []})
        unpack = lambda part: np.frombuffer(b"".join(part["code"]), np.uint8).reshape(len(part), -1)
        own = asked["id"].to_numpy()
        results = list(search(held["id"].to_numpy(), unpack(held), unpack(asked), own, k))
        return pd.DataFrame({"query_id": np.repeat(own, [len(r[0]) for r in results]), "neighbour_id": np.concatenate([r[0] for r in results]),
                             "distance": np.concatenate([r[1] for r in results])})

    found = cells.groupBy("shard", "block").applyInPandas(search_cell, "query_id long, neighbour_id long, distance int")
    nearest = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    return (found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "neighbour_id", "distance"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest ``embeddings``, by sign codes, of every one whose id is divisible by 50."""
    codes = spark.read.parquet(f"{root}/embeddings.parquet").select(F.col("vec_id").alias("id"), sign_code("embedding").alias("code"))
    return nearest_codes(codes, codes.where(F.col("id") % 50 == 0))
