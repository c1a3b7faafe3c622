"""Writers for CSV, JSON and Parquet output."""
