"""Readers and writers: downloads, the observation store, the index and CSV extracts."""
