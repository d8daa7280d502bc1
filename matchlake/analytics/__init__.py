"""Analytics for league standings, form, streaks and match metrics."""
