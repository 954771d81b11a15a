"""Corpus preparation for language-model training: scans, deduplication, scoring and packing."""
