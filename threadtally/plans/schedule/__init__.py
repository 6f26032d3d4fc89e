"""End-to-end weekly runs: single weeks, backfills and resuming interrupted runs."""
