"""Batch jobs that read inputs, apply operators and write to the given output paths."""
