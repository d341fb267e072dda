"""Recurring maintenance jobs, each of which updates the stored tables atomically."""
