"""Column expressions: rate arithmetic, dealer classification and calendar months."""
