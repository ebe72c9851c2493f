"""Column expressions: numbers, text, markup, time windows and statistics."""
