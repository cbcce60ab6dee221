"""Operators that turn a text corpus into training data: filter, deduplicate, tokenize, pack, search."""
