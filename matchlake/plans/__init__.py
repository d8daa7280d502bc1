"""The end-to-end daily pipeline: collect, load, build and validate."""
