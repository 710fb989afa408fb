"""Column expressions: text rules, tokenisers, n-grams and time helpers."""
