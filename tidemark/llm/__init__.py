"""Preparing text corpora for language-model training: selection, deduplication and formatting."""
