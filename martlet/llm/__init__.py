"""Operators that clean, classify, deduplicate and tokenize text corpora."""
