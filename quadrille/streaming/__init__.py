"""Structured Streaming queries that keep stored spatial tables up to date."""
