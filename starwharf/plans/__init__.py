"""Batch jobs. Each package's ``queries`` module runs its jobs against a data directory."""
