"""Restartable Structured Streaming versions of the scoring, cleaning and counting jobs."""
