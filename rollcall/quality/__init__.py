"""Data quality checks for issues that would make the reports misleading."""
