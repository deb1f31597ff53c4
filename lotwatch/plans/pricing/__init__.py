"""Pricing plans for lot prices, price history and revenue."""
