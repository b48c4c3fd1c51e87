"""Operators that prepare text corpora for training language models. Nothing else in luxfield depends on them."""
