"""Writes to the store: insert-only loads, upserts and atomic batches."""
