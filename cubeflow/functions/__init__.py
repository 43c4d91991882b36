"""Column expressions: time parsing, text splitting, validation and money."""
