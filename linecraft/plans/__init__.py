"""Jobs and reports over the line tables, each a function of (spark, tables_dir)."""
