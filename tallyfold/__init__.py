"""Sales and budget consolidation on Spark: ingest, clean, allocate, store and reconcile."""

__version__ = "0.1.0"
