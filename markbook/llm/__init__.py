"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface; ``jobs`` applies the
operators to the ``documents`` and ``pages`` tables.
"""
