"""Column functions: dates, text, names and business rules."""
