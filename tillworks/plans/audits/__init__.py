"""Data quality checks for missing or inconsistent data in the exports and the database."""
