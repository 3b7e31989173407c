"""Relational building blocks: joins, one-row-per-key reductions, counts."""
