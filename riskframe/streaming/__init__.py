"""Structured Streaming jobs that keep features, scores and quality metrics up to date."""
