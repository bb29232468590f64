"""Column expressions for text, tokens and vectors."""
