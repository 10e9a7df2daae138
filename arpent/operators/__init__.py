"""Transformations from raw lines to the ranking, and their shared skew-resistant helpers."""
