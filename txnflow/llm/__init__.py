"""Preparation of text corpora for model training: archives, deduplication, filters, token ids."""
