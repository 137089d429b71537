"""Column expressions for missing values, wall-clock time, text parsing and statistical moments."""
