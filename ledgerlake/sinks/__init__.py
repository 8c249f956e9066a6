"""Output sinks: Parquet tables, batch folders, scratch space and SQL databases."""
