"""Readers for stored tables, CSV files and streams."""
