"""Column expressions: parsing rules, keys, bands and verdicts."""
