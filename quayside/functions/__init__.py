"""Column expressions for text, numbers, JSON, timestamps, tags and display labels."""
