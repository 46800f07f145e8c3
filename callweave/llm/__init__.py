"""Spark operators that prepare text and vectors for training language models."""
