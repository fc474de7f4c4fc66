"""Operators that prepare text corpora for training language models.

A corpus is any DataFrame with an integer ``doc_id`` and a string ``text``. Operators read only
their documented columns, so other columns may have any name. Operators that return documents pass
the other columns through unchanged. ``jobs`` applies each operator to the tables in a data
directory.
"""
