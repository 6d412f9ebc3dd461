"""Readers for files, databases and tables, and writers for tables."""
