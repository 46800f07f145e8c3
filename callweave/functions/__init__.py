"""Column expressions and in-task byte helpers (capture parsing and writing)."""
