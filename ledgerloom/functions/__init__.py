"""Column expressions for UTC dates, exact monetary arithmetic and strict string parsing."""
