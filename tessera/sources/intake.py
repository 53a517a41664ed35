"""Load delimited text files into typed tables and report what arrived."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.io import read_first_available, run_sql, write_table
from tessera.sources.schemas import SCHEMAS, schema_of

#: Stands for a quoted empty field while a file is read, since Spark would read it as null.
EMPTY_TEXT = "\u0000"

#: Quoted fields may hold quotes (doubled), separators and line breaks; spaces and the text NA are kept.
TEXT_FORMAT = {"header": True, "escape": '"', "multiLine": True, "lineSep": "\n", "emptyValue": EMPTY_TEXT,
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "mode": "FAILFAST"}


@dataclass(frozen=True)
class TextSource:
    """A table's text files: the places where they may lie, in order of preference, and their separator."""

    name: str
    locations: tuple[str, ...]
    sep: str = ","


def read_text_table(spark: SparkSession, source: TextSource) -> DataFrame:
    """The first existing location of a source with its declared types.

    A field left out is null, a quoted empty field is empty text.  A row that does not fit the types fails.
    """
    rows = read_first_available(spark, source.locations, fmt="csv", schema=SCHEMAS[source.name], sep=source.sep, **TEXT_FORMAT)
    return rows.replace(EMPTY_TEXT, "")


def intake_report_sql(name: str) -> str:
    """SQL text that counts the rows, missing cells and text characters of a loaded table."""
    fields = schema_of(name).fields
    nulls = " + ".join(f"count_if(`{f.name}` IS NULL)" for f in fields)
    chars = " + ".join(f"coalesce(sum(char_length(`{f.name}`)), 0)" for f in fields if f.dataType.typeName() == "string")
    return f"SELECT '{name}' AS source, count(*) AS rows, {nulls} AS null_cells, {chars or 'CAST(0 AS BIGINT)'} AS text_chars FROM {name}"


def load_text_files(spark: SparkSession, sources: Iterable[TextSource], out: str) -> DataFrame:
    """Write every source as a typed table ``<out>/<name>.parquet``; returns one row per table, measured
    on what was stored."""
    tables = {}
    for source in sources:
        path = f"{out}/{source.name}.parquet"
        write_table(read_text_table(spark, source), path)
        tables[source.name] = spark.read.parquet(path)
    return run_sql(spark, " UNION ALL ".join(intake_report_sql(name) for name in tables), tables)
