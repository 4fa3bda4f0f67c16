"""Operators for preparing training data: deduplication, scoring, mixing, tokens, sharding, vector search."""
