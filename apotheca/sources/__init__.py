"""Table readers, result loaders and sinks."""

from apotheca.sources.sinks import export_csv, register_tables, write_table
from apotheca.sources.tables import (
    normalize_columns,
    read_daily_csv,
    read_daily_csv_as_uploads,
    read_result_csv,
    read_table,
)

__all__ = [
    "export_csv",
    "normalize_columns",
    "read_daily_csv",
    "read_daily_csv_as_uploads",
    "read_result_csv",
    "read_table",
    "register_tables",
    "write_table",
]
