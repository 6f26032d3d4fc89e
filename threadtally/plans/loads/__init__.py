"""Loads from the lake into date-partitioned warehouse tables, and table maintenance."""
