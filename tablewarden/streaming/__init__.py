"""Structured Streaming jobs with exactly-once micro-batch commits."""
