"""Writing tables to Parquet folders."""
