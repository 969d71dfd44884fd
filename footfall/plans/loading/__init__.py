"""Bulk import and export of views: batch loads, SQL databases and text files."""
