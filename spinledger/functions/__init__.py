"""Column expressions for times, dates, names and JSON text."""
