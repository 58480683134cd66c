"""Operators that turn a corpus of documents into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise, null
text is treated as empty, other columns are ignored regardless of name, text is never truncated,
and empty input produces empty output.
"""
