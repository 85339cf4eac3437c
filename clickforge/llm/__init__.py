"""Operators that prepare text for training language models.

Each module holds one operator over a table of documents with at least the
columns ``doc_id`` and ``text``.  ``jobs`` applies them to a folder of tables.
"""
