"""Sales and budget reports."""
