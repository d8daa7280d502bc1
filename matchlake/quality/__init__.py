"""Data quality: checks on models and inputs, and reconciliation with the source."""
