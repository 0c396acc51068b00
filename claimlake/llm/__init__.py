"""Operators that prepare documents and vectors for training language models."""
