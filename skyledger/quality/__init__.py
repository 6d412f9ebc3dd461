"""Data quality checks on deliveries and lookups that explain dropped or duplicate rows in loads."""
