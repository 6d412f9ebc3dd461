"""Curate, load, validate and analyse flight records with Apache Spark."""
