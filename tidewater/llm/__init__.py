"""Preparing text corpora for language-model training: search, scans, dedup, packing and formatting."""
