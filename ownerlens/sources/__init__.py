"""Sources and sinks: Parquet tables, ZIP filing archives and CSV files."""
