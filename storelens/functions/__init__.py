"""Column expressions shared across operators."""
