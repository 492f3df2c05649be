"""Structured Streaming jobs that process responses and pages as they arrive."""
