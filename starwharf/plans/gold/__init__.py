"""Gold layer star schema: surrogate-key dimensions, a date dimension and the sales fact table."""
