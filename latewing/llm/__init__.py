"""Operators that turn a corpus of documents into training data for language models.

Documents are rows with ``doc_id`` and ``text``; some operators also need ``lang`` and ``source``.
Additional columns are ignored and may have any name; operators that return documents pass them
through. A word is a sequence of characters other than ASCII whitespace.
"""
