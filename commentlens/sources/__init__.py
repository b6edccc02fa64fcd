"""I/O for CSV sources, Parquet tables, HTML reports and the shared workspace."""
