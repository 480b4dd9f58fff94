"""Table scans and sinks (Parquet tables, CSV sheets)."""

from tagflow.sources.tables import (
    append_log, export_sheet, read_table, scan_sheet, scan_table, table_path, write_snapshot,
)

__all__ = ["append_log", "export_sheet", "read_table", "scan_sheet", "scan_table",
           "table_path", "write_snapshot"]
