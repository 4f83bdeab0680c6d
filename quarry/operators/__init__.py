"""Table operators: lexicon scoring, indexing and splits, metrics, charts and corpus steps."""
