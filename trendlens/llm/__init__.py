"""Operators that prepare text for training language models.

Every operator takes a DataFrame of documents and returns a DataFrame.  The
documents have an id column (``doc_id``) and a text column (``text``); other
columns are allowed, whatever their names.
"""
