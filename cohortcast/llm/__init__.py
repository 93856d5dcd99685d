"""Operators for preparing text corpora: search, deduplication, filtering and tokenization."""
