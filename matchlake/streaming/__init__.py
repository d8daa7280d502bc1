"""Structured Streaming jobs that ingest files as they arrive.

No job uses a watermark, since records can arrive arbitrarily late and must still be processed.
"""
