"""Spark pipelines for football fixtures and statistics, from raw responses to marts and ratings."""

__version__ = "0.1.0"
