"""A retail sales warehouse on Spark: ingest, dimensional loading, quality checks and reports."""

__version__ = "0.1.0"
