"""Data quality checks for constraint violations and cross-table inconsistencies."""
