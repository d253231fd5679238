"""Operators for preparing large text corpora: extraction, archives, filtering, deduplication, packing."""
