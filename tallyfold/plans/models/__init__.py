"""Fitted models for imputation and forecasting. All take raw sheet rows as input."""
