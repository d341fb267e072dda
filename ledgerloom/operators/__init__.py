"""Table-agnostic DataFrame operators shared across jobs."""
