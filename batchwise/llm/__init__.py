"""Preparing text corpora for language models: formatting, filtering, counting, deduplicating,
packing and sharding documents. Nothing else in the library depends on this package."""
