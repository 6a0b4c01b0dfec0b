"""Operators that prepare text corpora, conversations and embeddings for training language models."""
