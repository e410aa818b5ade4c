"""Structured Streaming jobs that clean and summarise observations as they arrive."""
