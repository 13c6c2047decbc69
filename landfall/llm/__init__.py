"""Operators that turn a table of documents into training data for language models.

Every operator takes a DataFrame with ``doc_id`` and ``text``. No other columns are read unless documented,
so extra columns may have any name. Null text is treated as empty. A *word* is a sequence of characters other
than ASCII whitespace. Words, lines and shingles are compared by their 64-bit hashes.
"""
