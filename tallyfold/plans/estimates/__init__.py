"""Approximate metrics from sketches and samples, trading precision for a single cheap pass."""
