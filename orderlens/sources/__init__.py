"""Readers and writers: declared-schema table reads, CSV and Parquet folders, catalog tables."""

from orderlens.sources.catalog import replace_table, run_sql
from orderlens.sources.files import overwrite_partitions, read_csv, write_csv, write_partitioned
from orderlens.sources.tables import SCHEMAS, read_table

__all__ = [
    "SCHEMAS",
    "overwrite_partitions",
    "read_csv",
    "read_table",
    "replace_table",
    "run_sql",
    "write_csv",
    "write_partitioned",
]
