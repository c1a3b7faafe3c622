"""Operational reports: compliance audits, metric series, rosters and chat messages."""
