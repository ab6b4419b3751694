"""Readers for stored tables, listing pages and CSV files."""
