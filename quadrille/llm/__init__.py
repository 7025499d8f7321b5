"""Operators that turn a table of documents into training data for language models.

A *document* is a row with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- each input row yields one output row, so duplicates are kept and empty input gives empty output;
- other columns are never read, and an output column replaces an input column of the same name.
"""
