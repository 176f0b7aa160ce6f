"""Structured Streaming versions of the counters and rankings."""
