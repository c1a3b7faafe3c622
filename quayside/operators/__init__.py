"""General-purpose DataFrame operators used by the jobs."""
