"""Readers and writers for exports, input tables, the warehouse and the star schema."""
