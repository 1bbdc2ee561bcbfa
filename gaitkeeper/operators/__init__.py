"""Reusable DataFrame transformations: quality checks, alignment and skew-tolerant joins."""
