"""File-based batch ETL jobs."""
