"""Column expressions. Missing values are always returned as null, never as NaN."""
