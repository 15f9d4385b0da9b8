"""Preparation of text, conversations and embeddings for training language models."""
