"""Storage layer: input tables, the store, hand-off folders and shared scratch space."""
