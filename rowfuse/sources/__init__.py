"""Table sources and sinks: declared schemas, Parquet ingest, CSV export."""

from .schemas import DECLARED
from .tables import (
    SchemaMismatch,
    check_schema,
    ingest,
    normalize_nan,
    read_csv,
    read_declared,
    read_table,
    scan_csv,
    table_path,
    write_csv,
)

__all__ = [
    "DECLARED",
    "SchemaMismatch",
    "check_schema",
    "ingest",
    "normalize_nan",
    "read_csv",
    "read_declared",
    "read_table",
    "scan_csv",
    "table_path",
    "write_csv",
]
