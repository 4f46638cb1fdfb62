"""Data quality profiling for raw string columns."""
