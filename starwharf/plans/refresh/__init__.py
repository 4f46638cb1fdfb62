"""Refresh pipelines that span multiple warehouse layers."""
