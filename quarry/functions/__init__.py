"""Column-level functions: text rules and the Porter stemmer."""
