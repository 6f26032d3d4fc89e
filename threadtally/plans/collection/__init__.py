"""Jobs that archive API pages and track ingestion progress."""
