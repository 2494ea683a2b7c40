"""Preparing text corpora for language models: quality, toxicity, near copies, tokens, packing, search."""
