"""Structured Streaming jobs that keep the store, the index and their monitors up to date."""
