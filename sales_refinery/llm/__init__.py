"""Operators for preparing text corpora and embeddings as training data.

Nothing else in the library imports this subpackage. Each module holds one operator with its
own general interface; ``queries`` applies them to the stored tables.
"""
