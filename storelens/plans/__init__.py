"""Jobs of (spark, root): read extracts, run operators, write tables."""
