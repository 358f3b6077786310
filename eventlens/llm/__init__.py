"""Operators that prepare text corpora for training language models.

Each module holds one operator and the query that applies it to the corpus
tables. Nothing else in the library imports this package.
"""
