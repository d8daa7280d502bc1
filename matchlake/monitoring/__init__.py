"""Ingestion monitoring: API quota usage, schema drift and data coverage."""
