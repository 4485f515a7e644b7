"""Corpus preparation for language-model training: filters, duplicates, mixing, packing."""
