"""Sources and sinks: landed tables, CSV extracts, CSV and GraphML writers."""

from tallyweb.sources.tables import null_missing_tokens, read_csv, read_csv_text, read_table, table_path

__all__ = ["null_missing_tokens", "read_csv", "read_csv_text", "read_table", "table_path"]
