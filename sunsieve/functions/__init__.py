"""Column-level helpers: time arithmetic, exact rounding, JSON parsing and row IDs."""
