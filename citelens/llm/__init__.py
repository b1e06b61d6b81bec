"""Corpus preparation for language-model training: filters, deduplication, mixing and output."""
