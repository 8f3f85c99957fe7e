"""Preparing text corpora for training language models: filters, deduplication, encoding, scoring."""
