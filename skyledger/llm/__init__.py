"""Operators that turn raw text and web pages into training data for language models.

Text operators take a DataFrame with the columns ``doc_id`` (long) and ``text``. Nothing else in the
library imports this package.
"""
