"""Ratings, forecasts and other models fitted to match results and statistics."""
