"""Reusable transformations for the jobs: curation, flight versioning and timeline windows."""
