"""Readers and writers.

All readers return lazy DataFrames; filters and projections applied later reach the scan
(``PushedFilters`` / ``ReadSchema`` in the plan) because every schema is declared up front.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tessera.sources.schemas import SCHEMAS, schema_of


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | str | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schema or SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None, sep: str = ",",
             **options) -> DataFrame:
    """CSV with a header row. Doubled quotes inside a field are an escaped quote; ``NA`` stays text.

    Without a schema the types are inferred, which costs an extra pass over the file and is
    meant for exploration only.
    """
    reader = spark.read.option("header", True).option("sep", sep).option("escape", '"')
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def read_tsv(spark: SparkSession, path: str, schema: StructType | None = None, **options) -> DataFrame:
    """Tab-separated variant of :func:`read_csv`."""
    return read_csv(spark, path, schema=schema, sep="\t", **options)


def read_first_available(spark: SparkSession, paths: Iterable[str], fmt: str = "parquet",
                         schema: StructType | None = None, **options) -> DataFrame:
    """Read the first location that exists, falling back to the next one.

    Only a missing path moves on to the next location; any other failure is raised.
    """
    last_error: Exception | None = None
    for path in paths:
        reader = spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        for key, value in options.items():
            reader = reader.option(key, value)
        try:
            return reader.load(path)
        except AnalysisException as error:
            if "PATH_NOT_FOUND" not in str(error) and "Path does not exist" not in str(error):
                raise
            last_error = error
    raise FileNotFoundError(f"none of the locations exist: {list(paths)}") from last_error


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None, properties: Mapping[str, str] | None = None) -> DataFrame:
    """A database table (or a ``(SELECT ...)`` subquery) as a DataFrame.

    With a numeric ``partition_column`` and bounds the read is split into ``num_partitions``
    range queries that run in parallel on the executors, instead of one connection pulling
    the whole table.  Credentials come from ``properties``; nothing is stored here.
    """
    source = table_or_query.strip()
    if source.lower().startswith("select"):
        source = f"({source}) AS source"  # Spark splits the read of a table or subquery, not of a query option
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions or 8))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def run_sql(spark: SparkSession, query: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run SQL text over DataFrames registered as temporary views under the given names."""
    for name, frame in tables.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(query)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Iterable[str] = (),
                fmt: str = "parquet") -> DataFrame:
    """Write a result table and return it as stored. The default ``overwrite`` makes a rerun replace, never append."""
    writer = df.write.mode(mode).format(fmt)
    cols = list(partition_by)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.save(path)
    return df.sparkSession.read.schema(df.schema).format(fmt).load(path).select(*[f"`{c}`" for c in df.columns])


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has completed."""
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(mark)


def read_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of table ``name`` in ``folder``, with its declared schema; files are picked up as they appear.

    The table is one file ``<name>.parquet``, a folder of that name with files of any name, or several of
    these that begin with the table's name.  A folder may be partitioned (``<column>=<value>``)."""
    folder = folder.rstrip("/")
    reader = spark.readStream.schema(SCHEMAS[name]).option("basePath", folder)  # without it, a batch takes partitions for plain folders
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{name}*.parquet").select(*schema_of(name).names)
