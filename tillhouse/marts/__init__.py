"""Marts that supplement the two Gold marts: store trends, items, customers, promotions, baskets."""
