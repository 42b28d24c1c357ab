"""Data quality checks, impact metrics and safe repairs for the roll."""
