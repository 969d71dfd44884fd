"""Build and maintain the star schema: setup, migration, dimensions, layout, summaries and deletion."""
