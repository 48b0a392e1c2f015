"""Operators for preparing training text: archives, deduplication, classifiers, tokens, packing."""
