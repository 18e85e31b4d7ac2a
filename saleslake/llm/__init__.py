"""Preparing text for language-model training: filters, deduplication, extraction and packing."""
