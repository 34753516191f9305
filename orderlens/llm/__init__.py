"""Preparation of language-model training text: filters, near-duplicates, tokens and packing."""
