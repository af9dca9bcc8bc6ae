"""Sources: Parquet line tables and text folders."""
