"""The staging views and the three marts: results, match details and team summary."""
