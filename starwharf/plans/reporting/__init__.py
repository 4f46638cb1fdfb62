"""Measures and datasets for reporting."""
