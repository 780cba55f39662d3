"""Jobs that write the curated tables: full refreshes, incremental merges and backfills."""
