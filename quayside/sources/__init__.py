"""Readers for tables, catalogs and various file formats."""
