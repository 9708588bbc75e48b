"""Structured Streaming jobs for scoring requests as they arrive."""
