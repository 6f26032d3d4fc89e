"""Weekly collection, warehousing and term analytics for forum posts, on Apache Spark."""

__version__ = "0.1.0"
