"""Order validation, totals, published reports and JSON feed ingestion."""
