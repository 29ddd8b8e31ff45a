"""Structured Streaming jobs that process deliveries as they arrive."""
