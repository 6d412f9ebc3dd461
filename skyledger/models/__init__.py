"""Models trained on historical flight data."""
