"""Readers and the ingest job for the ride tables."""
