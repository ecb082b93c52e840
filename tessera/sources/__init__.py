"""Readers and writers: Parquet tables, delimited and JSON files, committed outputs."""

from tessera.sources.tables import read_delimited, read_export, read_json_records, read_table
from tessera.sources.committed import read_committed, write_committed, write_documents, write_ordered_delimited

__all__ = [
    "read_table",
    "read_delimited",
    "read_export",
    "read_json_records",
    "write_committed",
    "read_committed",
    "write_ordered_delimited",
    "write_documents",
]
