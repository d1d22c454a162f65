"""Data sources and sinks: Parquet inputs, workbook directories, stored tables and reports."""
