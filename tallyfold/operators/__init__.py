"""Generic DataFrame operators with no sales-specific logic."""
