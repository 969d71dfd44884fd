"""Reading and writing: Parquet tables, delimited text, the catalog and SQL databases."""
