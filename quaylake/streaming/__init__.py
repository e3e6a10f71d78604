"""Continuous ingest of feed archives as they land."""
