"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame and returns a DataFrame. ``jobs`` binds them to
a folder of tables with production parameters.
"""
