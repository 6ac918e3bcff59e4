"""Preparing text corpora for training language models: deduplication, filtering, extraction,
token counting, mixing, archives and vector search, each as one Spark operator per module."""
