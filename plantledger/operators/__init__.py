"""Operators: relational building blocks, integrity checks and set-based changes."""
