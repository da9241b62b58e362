"""Preparing text corpora, conversations and vectors for language-model training."""
