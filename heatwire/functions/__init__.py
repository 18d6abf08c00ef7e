"""Column expressions and helpers for user-defined functions."""
