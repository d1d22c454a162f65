"""Diagnostics for amounts lost by the standard allocation, and alternative allocations that preserve totals."""
