"""Preparing text and vectors for model training: scoring, deduplication, search, packing, archives."""
