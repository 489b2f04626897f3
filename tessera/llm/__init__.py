"""Operators for preparing large text corpora: filters, near-duplicates, search, tokens and packing."""
