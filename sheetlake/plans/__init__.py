"""Jobs that modify stored data: the daily run, silver merges, ingestion and maintenance."""
