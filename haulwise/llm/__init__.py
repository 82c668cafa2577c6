"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over any DataFrame,
and the query that applies it to the corpus tables of a folder.
"""
