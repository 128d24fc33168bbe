"""Column expressions for monetary amounts, wall-clock time and display formatting."""
