"""Structured Streaming jobs that validate, deduplicate, score and monitor incoming files."""
