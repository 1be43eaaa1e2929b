"""Operators for preparing text corpora: language, duplicates, quality, private data, mixing and encoding."""
