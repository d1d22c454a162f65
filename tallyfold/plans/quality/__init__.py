"""Pre-load data quality checks for the raw sheets, the lookup and the recode rules."""
