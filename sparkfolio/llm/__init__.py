"""Operators that turn crawled text, web addresses and conversations into model training data."""
