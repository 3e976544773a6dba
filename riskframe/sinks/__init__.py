"""Writers for Parquet and CSV directories, incremental tables, catalog tables and databases."""
