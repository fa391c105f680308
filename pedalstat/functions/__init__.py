"""Column expressions: CSV field splitting, strict numbers, lenient dates."""
