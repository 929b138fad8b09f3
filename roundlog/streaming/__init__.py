"""Structured Streaming ingestion of the round log and the live tables it maintains."""
