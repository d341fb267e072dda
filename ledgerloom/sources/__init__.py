"""Table I/O for extracts, state directories and shared scratch space."""
