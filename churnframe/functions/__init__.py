"""Column expressions: cleaning rules, vocabularies and exact arithmetic."""
