"""Column expressions for raw text parsing, business rules and measures."""
