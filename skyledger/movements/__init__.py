"""Time-ordered flight analyses, using only the latest version of each flight."""
