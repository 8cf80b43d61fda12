"""Reading forum tables (Parquet and CSV exports) and writing stored tables."""
