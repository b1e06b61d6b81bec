"""Relational operators: curation, unnesting, normalisation, metrics and report cuts."""
