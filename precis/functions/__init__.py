"""Column expressions: record fields, tokens, sentences, numbers."""
