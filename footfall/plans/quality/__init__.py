"""Data quality: constraint checks and profiling of the flat table."""
