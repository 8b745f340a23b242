"""Forecasting models: per-series seasonal models and a stacked tree ensemble."""
