"""Column expressions: geometry on the integer grid and tag parsing."""
