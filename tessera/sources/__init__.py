"""Declared schemas, readers and writers."""

from tessera.sources.schemas import SCHEMAS, schema_of
from tessera.sources.io import (read_csv, read_first_available, read_jdbc, read_table, read_tsv,
                                run_sql, write_table)

__all__ = ["SCHEMAS", "schema_of", "read_table", "read_csv", "read_tsv", "read_first_available",
           "read_jdbc", "run_sql", "write_table"]
