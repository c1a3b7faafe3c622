"""Structured Streaming jobs: topics, change data capture, archives, counts and alerts."""
