"""Column expressions for numbers, time and sets of days."""
