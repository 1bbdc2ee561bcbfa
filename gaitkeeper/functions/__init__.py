"""Column expressions for timestamps, lenient JSON parsing and motion metrics."""
