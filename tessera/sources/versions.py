"""Tables that go from one version to the next at once.

A table's folder holds data folders, which never change, and numbered version files that say which of
them make up the table.  A change writes new data first and then, by one rename, the next version
file.  A reader thus sees the table before or after a change and never part of one, and a frame that was
read earlier keeps its rows.  A table has one writer at a time.  Data that no version needs any more
stays until the owner of the storage removes it.

A partitioned table has a whole number in ``partition_by``; reads and merges open only the partitions
they are given.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: A partition to which so many appends were made is rewritten as one.
MOST_FOLDERS = 32
_PART = "_part"
_NULL = "__HIVE_DEFAULT_PARTITION__"


def _file_system(spark: SparkSession, path: str) -> tuple:
    """(the Hadoop file system that holds ``path``, the constructor of its paths)."""
    of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return of(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), of


def _names(spark: SparkSession, folder: str) -> list[str]:
    files, of = _file_system(spark, folder)
    return [f.getPath().getName() for f in files.listStatus(of(folder))] if files.exists(of(folder)) else []


def current_version(spark: SparkSession, path: str) -> int:
    """Number of the table's current version; 0 if there is no table."""
    return max((int(n.removesuffix(".json")) for n in _names(spark, f"{path}/versions") if n.endswith(".json")), default=0)


def _state(spark: SparkSession, path: str) -> dict:
    """Schema and data folders by partition of the current version."""
    version = current_version(spark, path)
    if not version:
        return {"version": 0, "schema": None, "parts": {}}
    files, of = _file_system(spark, path)
    stream = files.open(of(f"{path}/versions/{version}.json"))
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")) | {"version": version}
    finally:
        stream.close()


def _publish(spark: SparkSession, path: str, before: dict, schema: StructType, parts: dict[str, list[str]]) -> None:
    files, of = _file_system(spark, path)
    written, target = of(f"{path}/versions/{uuid.uuid4().hex}.new"), of(f"{path}/versions/{before['version'] + 1}.json")
    stream = files.create(written)
    stream.write(bytearray(json.dumps({"schema": schema.jsonValue(), "parts": parts}), "utf-8"))
    stream.close()
    if files.exists(target) or not files.rename(written, target):
        raise RuntimeError(f"{path} was changed by another writer")


def _write(rows: DataFrame, path: str, partition_by: str | None, within: Sequence[str] = ()) -> dict[str, list[str]]:
    """Write rows to a new data folder, by further columns ``within`` partitions; returns the folder of each partition."""
    folder = f"data/{uuid.uuid4().hex}"
    part = F.col(partition_by).cast("string") if partition_by else F.lit("0")
    if partition_by:
        rows = rows.hint("rebalance", partition_by, *within)  # one or a few files for each partition, several for a large one
    rows.withColumn(_PART, part).write.partitionBy(_PART, *within).parquet(f"{path}/{folder}")
    return {n.removeprefix(f"{_PART}="): [f"{folder}/{n}"] for n in _names(rows.sparkSession, f"{path}/{folder}") if n.startswith(_PART)}


def _read(spark: SparkSession, path: str, state: dict, schema: StructType, parts: Iterable[int | None] | None) -> DataFrame:
    chosen = state["parts"] if parts is None else {_NULL if p is None else str(p) for p in parts}
    folders = [f"{path}/{folder}" for part in chosen for folder in state["parts"].get(part, [])]
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_current(spark: SparkSession, path: str, parts: Iterable[int | None] | None = None) -> DataFrame | None:
    """The current version of the table at ``path``, or only the given partitions; None if there is no table."""
    state = _state(spark, path)
    return _read(spark, path, state, StructType.fromJson(state["schema"]), parts) if state["version"] else None


def parts_of(rows: DataFrame, partition_by: str) -> list[int | None]:
    """The partitions that rows belong to."""
    return [r[0] for r in rows.select(partition_by).distinct().collect()]


def merge_by_key(spark: SparkSession, updates: DataFrame, path: str, key: Sequence[str], order_by: Sequence[str],
                 keep: str = "max", partition_by: str | None = None) -> DataFrame:
    """Upsert ``updates`` into the table at ``path`` and return its new version.

    With ``keep="max"`` (or ``"min"``) one row of each key survives: that with the greatest (or least)
    ``order_by`` values, stored or new.  With ``keep="replace"`` the new rows of a key, one or many, take the
    place of all its stored ones.  Applying the same updates twice changes nothing, so a rerun or a
    replayed micro-batch is harmless.  Only partitions with updates are read and written; a key always has
    the same partition.
    """
    columns, state = updates.columns, _state(spark, path)
    stored = _read(spark, path, state, updates.schema, parts_of(updates, partition_by) if partition_by else None)
    if keep == "replace":
        merged = stored.join(updates.select(*key).distinct(), list(key), "left_anti").select(*columns).unionByName(updates)
    else:
        rest = [c for c in columns if c not in key]
        packed = F.struct(*order_by, *[c for c in rest if c not in order_by])
        merged = (stored.unionByName(updates).groupBy(*key).agg((F.max if keep == "max" else F.min)(packed).alias("_row"))
                  .select(*key, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*columns))
    parts = state["parts"] | _write(merged, path, partition_by)
    _publish(spark, path, state, updates.schema, parts)
    return _read(spark, path, {"parts": parts}, updates.schema, None)


def replace_partitions(rows: DataFrame, path: str, partition_by: str, within: Sequence[str] = ()) -> DataFrame:
    """Put ``rows`` in the place of all that the partitions they belong to held, and return the new version.

    The columns ``within`` only name folders inside a partition and are not kept.
    """
    spark, state, schema = rows.sparkSession, _state(rows.sparkSession, path), rows.drop(*within).schema
    parts = state["parts"] | _write(rows, path, partition_by, within)
    _publish(spark, path, state, schema, parts)
    return _read(spark, path, {"parts": parts}, schema, None)


def append_rows(rows: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Add rows to the table at ``path`` without reading it, and return the rows added.

    A partition that has grown in many small steps is rewritten, repeated rows once.
    """
    spark, state = rows.sparkSession, _state(rows.sparkSession, path)
    added = _write(rows, path, partition_by)
    parts = state["parts"] | {p: state["parts"].get(p, []) + folders for p, folders in added.items()}
    scattered = {p: folders for p, folders in parts.items() if len(folders) > MOST_FOLDERS}
    if scattered:
        whole = _read(spark, path, {"parts": scattered}, rows.schema, None).distinct()
        parts |= _write(whole, path, partition_by)
    _publish(spark, path, state, rows.schema, parts)
    return _read(spark, path, {"parts": added}, rows.schema, None)


def append_new_rows(spark: SparkSession, rows: DataFrame, path: str, key: Sequence[str]) -> DataFrame:
    """Add those rows whose key the table at ``path`` lacks, and return them; a rerun adds nothing."""
    stored = read_current(spark, path)
    return append_rows(rows if stored is None else rows.join(stored.select(*key), list(key), "left_anti").select(*rows.columns), path)
