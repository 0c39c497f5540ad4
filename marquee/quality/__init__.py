"""Data quality checks that explain missing or unreliable values in the report."""
