"""Column expressions: values, text, column names and geometry."""
