"""Operators that turn a raw text corpus into training data: extraction, filtering, deduplication, tokenization."""
