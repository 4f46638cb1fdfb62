"""Bronze layer: CSV exports ingested as raw strings."""
