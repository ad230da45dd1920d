"""Column functions: exact money arithmetic and tolerant parsing."""
