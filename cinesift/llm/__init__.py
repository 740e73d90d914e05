"""Preparation of text corpora for language-model training: tokenising,
packing, sharding, deduplication, filtering and mixing of document tables."""
