"""Ingestion of archives and flat files into the typed data lake."""
