"""Column expressions: time arithmetic, missing values and line protocol."""
