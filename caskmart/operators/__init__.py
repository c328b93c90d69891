"""Reusable relational operators: latest row per key, data-quality checks and
bounded-error estimates."""
