"""Ranked full-text search over document and request tables, and search log analytics."""
