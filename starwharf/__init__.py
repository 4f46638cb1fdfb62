"""A PySpark medallion warehouse for order lines, from CSV exports to a star schema and reports."""
