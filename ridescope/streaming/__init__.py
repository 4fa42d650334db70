"""Structured Streaming jobs over landed trips, sessions and feature rows."""
