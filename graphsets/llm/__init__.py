"""Preparing text corpora for language-model training: filter, deduplicate, mix, shard and pack."""
