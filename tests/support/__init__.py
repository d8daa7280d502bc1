"""Shared test utilities: row builders, comparisons, edge-case data and a row-by-row loader."""
