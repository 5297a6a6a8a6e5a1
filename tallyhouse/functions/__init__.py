"""Column expressions for string parsing, calendar periods and labels."""
