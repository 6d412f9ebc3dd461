"""Exact and approximate reports over curated flights."""
