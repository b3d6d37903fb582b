"""Column-level functions: literal cells, instants, postal codes, distance, aggregate helpers."""
