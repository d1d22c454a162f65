"""Load steps exposed as standalone queries for tracing data lineage."""
