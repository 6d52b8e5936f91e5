"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface and the thin query that applies it to
the tables of a data folder.  Nothing outside this package imports it.
"""
