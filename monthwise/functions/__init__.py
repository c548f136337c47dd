"""Column expressions shared by the operators: numbers, dates, parsing and aggregates."""
