"""Operators for preparing text corpora: encoding, deduplication, extraction, filtering and packing."""
