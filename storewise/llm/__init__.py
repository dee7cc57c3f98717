"""Operators and queries that prepare text and vectors for training language models."""
