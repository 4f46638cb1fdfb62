"""Reusable DataFrame operators for large and skewed datasets."""
