"""Column expressions and skew-safe ranking helpers shared by the operators."""
