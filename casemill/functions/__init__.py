"""Column expressions for cell-level and row-level transformations."""
