"""Machine learning models for order data, and customer entity resolution."""
