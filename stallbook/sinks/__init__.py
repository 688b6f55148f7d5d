"""Output sinks: Parquet tables, file exports, the quarantine table and relational databases."""
