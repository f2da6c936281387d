"""Preparing text corpora for language-model training: copies, tokens, quality, packing, shards, search."""
