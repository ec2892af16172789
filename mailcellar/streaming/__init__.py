"""Structured Streaming jobs that keep archives, indexes and monitors up to date."""
