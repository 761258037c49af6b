"""Preparing text for language-model training: archives, rules, deduplication, tokens, packing and search."""
