"""Reusable DataFrame transformations that stay exact and parallel under key skew."""
