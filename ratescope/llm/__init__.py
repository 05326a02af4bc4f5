"""Preparation of text for language-model training: filters, duplicates, privacy, packing."""
