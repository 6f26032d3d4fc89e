"""Readers and writers for input tables, API pages, JSON Lines, CSV and partitioned tables."""
