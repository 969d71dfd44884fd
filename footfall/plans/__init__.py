"""Batch jobs by subject. Each module has DataFrame transformations and jobs that run them on a data directory."""
