"""Ingestion of landed JSON into flat records: responses, hand-off documents and the collector."""
