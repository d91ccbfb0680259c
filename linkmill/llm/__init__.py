"""Operators that prepare a text corpus for training language models.

Text operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column, and accept any additional
columns regardless of name. "Earlier" always means a smaller ``doc_id``. The rest of linkmill does not
depend on this subpackage.
"""
