"""Queries backing the dashboard's team, match and comparison views."""
