"""Data quality checks for the lake and the warehouse."""
