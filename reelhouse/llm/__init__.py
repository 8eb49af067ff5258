"""Operators that prepare text, page and vector tables as training data for language models."""
